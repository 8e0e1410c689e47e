"""Exact top-k inner-product search by distributed histogram selection.

Every candidate is scored against a block of queries, but tasks aggregate the scores into histograms
instead of materializing them as rows. The merged histograms show which bin holds each query's k-th
score, and the next pass refines that bin. Once a bin is a single score shared by too many
candidates, refinement continues on their ids. A final pass emits the few candidates at or above
each query's threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from hingeworks.llm import segments
from hingeworks.storage.scratch import new_scratch_path, stage

BLOCK_QUERIES = 4096
BINS = 256
_BLOCK_COMPONENTS = 2**22
_TILE_SCORES = 2**19
_MAX_SCORE = 2**63 - 1
_SAFE_LONG_LIMIT = 2.0**62
_EXACT_DOUBLE_LIMIT = 2**53
_HITS_SCHEMA = "query_id long, candidate_id long, score long"
_SCORE, _TIE = 0, 1


def quantize(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x), or null if it is non-finite or overflows."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector_col, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    Both inputs need an integer ``key_col`` and an integer array ``vector_col``; other columns are
    ignored. Ties are broken by the smaller key. If there are fewer than ``k`` candidates, all are
    returned. ``skip_own`` excludes the candidate with the same key as the query.

    Rows with a null key, vector or component are dropped. Rows are deduplicated by key, keeping the
    lexicographically smallest vector. Short vectors are zero-padded. Scores that overflow 64 bits
    are clamped to +/-(2**63 - 1). If either input is empty, so is the result.

    Queries are processed in blocks of about ``block_queries``, so neither input must fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    candidates, candidate_stats = _stage_valid_vectors(candidates, key_col, vector_col)
    queries, query_stats = _stage_valid_vectors(queries, key_col, vector_col)
    if not candidate_stats["rows"] or not query_stats["rows"]:
        return _rank_top_k(spark.createDataFrame([], _HITS_SCHEMA), k)

    block_size = max(
        1, min(block_queries, _BLOCK_COMPONENTS // max(1, query_stats["width"]))
    )
    num_blocks = math.ceil(query_stats["rows"] / block_size)
    hits_dir = new_scratch_path(spark, "top-k")
    for block_id in range(num_blocks):
        query_table = queries.filter(
            pmod(xxhash64("id"), lit(num_blocks)) == block_id
        ).toArrow()
        block = _Block.covering(
            query_table, query_stats["width"], candidate_stats, k, skip_own
        )
        pending = np.arange(query_table.num_rows)
        while len(pending):
            histograms = _histograms(candidates, block.only(pending))
            pending = pending[list(map(block.narrow, pending, histograms))]
        if query_table.num_rows:
            candidates.mapInArrow(block.hits, _HITS_SCHEMA).write.parquet(
                f"{hits_dir}/{block_id}"
            )
    return _rank_top_k(
        spark.read.schema(_HITS_SCHEMA).parquet(hits_dir, recursiveFileLookup=True), k
    )


@dataclass
class _Block:
    """A block of queries, each with a search range known to contain its k-th best candidate.

    ``low`` and ``high`` bound the score and the tie-breaker, which is the id's bitwise complement
    so that higher is better for both. ``wanted`` is how many of the top k fall within the range;
    the rest are above it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray
    k: int
    skip_own: bool

    @classmethod
    def covering(
        cls,
        queries: pa.Table,
        width: int,
        candidate_stats: dict,
        k: int,
        skip_own: bool,
    ) -> "_Block":
        """Create a block whose ranges cover every candidate, using the Cauchy-Schwarz bound."""
        norm_products = np.sqrt(
            queries["squared_norm"].to_numpy() * candidate_stats["squared_norm"]
        )
        bounds = (np.minimum(norm_products, _SAFE_LONG_LIMIT) * (1 + 1e-9)).astype(
            np.int64
        ) + 1
        bounds[norm_products >= _SAFE_LONG_LIMIT] = _MAX_SCORE
        # Doubles multiply much faster and are exact as long as the integers fit in 53 bits.
        dtype = np.float64 if bounds.max(initial=0) < _EXACT_DOUBLE_LIMIT else np.int64
        return cls(
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"].combine_chunks(), width, dtype),
            np.column_stack(
                [-bounds, np.full_like(bounds, ~candidate_stats["last_id"])]
            ),
            np.column_stack(
                [bounds, np.full_like(bounds, ~candidate_stats["first_id"])]
            ),
            np.full_like(bounds, k),
            k,
            skip_own,
        )

    def only(self, indices: np.ndarray) -> "_Block":
        arrays = (self.ids, self.vectors, self.low, self.high, self.wanted)
        return _Block(*(array[indices] for array in arrays), self.k, self.skip_own)

    def narrow(self, query_idx: int, histogram: np.ndarray) -> bool:
        """Narrow a query's range to its k-th candidate's bin; return whether to refine further."""
        cumulative_counts = np.cumsum(histogram[::-1])
        if cumulative_counts[-1] <= self.wanted[query_idx]:
            return False
        bins_above = int(np.searchsorted(cumulative_counts, self.wanted[query_idx]))
        kth_bin = BINS - 1 - bins_above
        self.wanted[query_idx] -= cumulative_counts[bins_above] - histogram[kth_bin]
        axis = (
            _TIE
            if self.low[query_idx, _SCORE] == self.high[query_idx, _SCORE]
            else _SCORE
        )
        low = int(self.low[query_idx, axis])
        high = int(self.high[query_idx, axis])
        bin_width = (high - low) // BINS + 1
        self.low[query_idx, axis] = low + kth_bin * bin_width
        self.high[query_idx, axis] = min(high, low + (kth_bin + 1) * bin_width - 1)
        # Sorting up to k extra rows at the end is cheaper than scoring everything again.
        return bool(histogram[kth_bin] > self.wanted[query_idx] + self.k)

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count one partition's candidates in each bin of each query's range."""
        tied = self.low[:, _SCORE] == self.high[:, _SCORE]
        low = np.where(tied, self.low[:, _TIE], self.low[:, _SCORE])
        high = np.where(tied, self.high[:, _TIE], self.high[:, _SCORE])
        bin_widths = (high - low).view(np.uint64) // np.uint64(BINS) + np.uint64(1)
        counts = np.zeros(len(self.ids) * BINS, np.int64)
        for query_idx, ids, scores in self._at_or_above(batches):
            values = np.where(tied[query_idx], ~ids, scores)
            in_range = (scores <= self.high[query_idx, _SCORE]) & (
                values <= high[query_idx]
            )
            query_idx = query_idx[in_range]
            values = values[in_range]
            bins = (values - low[query_idx]).view(np.uint64) // bin_widths[query_idx]
            np.add.at(counts, query_idx * BINS + bins.view(np.int64), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    def hits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_idx, ids, scores in self._at_or_above(batches):
            columns = {
                "query_id": self.ids[query_idx],
                "candidate_id": ids,
                "score": scores,
            }
            yield pa.record_batch(columns)

    def _at_or_above(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, candidate ids and scores for pairs at or above the lower bound."""
        tile_size = max(1, _TILE_SCORES // max(self.vectors.shape))
        for batch in batches:
            for start in range(0, batch.num_rows, tile_size):
                tile = batch.slice(start, tile_size)
                matrix = _to_matrix(
                    tile["vector"], self.vectors.shape[1], self.vectors.dtype
                )
                products = _inner_products(self.vectors, matrix)
                query_idx, candidate_idx = np.nonzero(products >= self.low[:, [_SCORE]])
                ids = tile["id"].to_numpy()[candidate_idx]
                scores = products[query_idx, candidate_idx]
                mask = (scores > self.low[query_idx, _SCORE]) | (
                    ~ids >= self.low[query_idx, _TIE]
                )
                if self.skip_own:
                    mask &= ids != self.ids[query_idx]
                yield query_idx[mask], ids[mask], scores[mask]


def _stage_valid_vectors(
    df: DataFrame, key_col: str, vector_col: str
) -> tuple[DataFrame, dict]:
    """Stage the valid, deduplicated vectors for repeated scans; return them with summary stats."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    observation = Observation()
    valid_vectors = (
        df.select(
            col(key_col).cast("long").alias("id"),
            col(vector_col).cast("array<long>").alias("vector"),
        )
        .filter(isnotnull("id") & ~exists("vector", isnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("squared_norm", squared_norm)
        .observe(
            observation,
            count("*").alias("rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max(size("vector")).alias("width"),
            F.max("squared_norm").alias("squared_norm"),
        )
    )
    return stage(valid_vectors, "vectors"), observation.get


def _histograms(candidates: DataFrame, block: _Block) -> np.ndarray:
    partial_counts = candidates.mapInArrow(block.histograms, "cell long, count long")
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(block.ids) * BINS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return counts.reshape(-1, BINS)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact scores. Pairs that may overflow are recomputed as Python ints and clamped."""
    products = (queries @ candidates.T).astype(np.int64, copy=False)
    if queries.dtype == np.int64:
        bounds = np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
        )
        for query_idx, candidate_idx in np.argwhere(bounds >= _SAFE_LONG_LIMIT):
            exact = math.sumprod(
                queries[query_idx].tolist(), candidates[candidate_idx].tolist()
            )
            products[query_idx, candidate_idx] = max(
                -_MAX_SCORE, min(exact, _MAX_SCORE)
            )
    return products


def _to_matrix(vectors: pa.ListArray, width: int, dtype) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(dtype)
    matrix = np.zeros((len(lengths), width), dtype)
    columns = segments.positions(lengths)
    in_bounds = columns < width
    matrix[segments.owners(lengths)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "candidate_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "candidate_id", "score").filter(
        col("rank") <= k
    )
