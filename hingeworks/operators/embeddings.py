"""Mean-pool code embeddings over lists of codes."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hingeworks.functions.text import list_codes, lower_or_empty
from hingeworks.operators.joins import lookup_join, split_by_frequency
from hingeworks.operators.rows import repartition_for_parallelism, unique_column_name
from hingeworks.operators.vector_copy import BroadcastVectors
from hingeworks.storage.scratch import stage

# Size limit for the vectors broadcast to each task: about 250,000 codes of 100 floats.
MAX_COPY_BYTES = 128 * 2**20
# Per-entry overhead in a task's dictionary, excluding the code string and its vector.
ENTRY_BYTES = 128
# Lists up to this length repeat most often, so they are used as the leading sort keys.
SHORT_LIST_CODES = 2

EMBEDDED_TYPE = (
    "struct<code_counts: array<int>, known_counts: array<int>, means: array<double>>"
)
_JOINED_TYPE = "array<struct<place: bigint, count: bigint, sum: array<double>>>"
_CODE_KEY_COLUMNS = ["list_name", "code"]


def unpivot_code_lists(
    df: DataFrame, lists: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``;``-delimited list columns into rows of ``list_name`` and ``codes``."""
    unpivoted_df = df.unpivot(list(keep), list(lists), "list_name", "text")
    return unpivoted_df.select(
        *keep, "list_name", list_codes(col("text")).alias("codes")
    )


class CodeVectors:
    """A table of ``(list_name, code, embedding)``, with one row per list name and code.

    The vocabulary grows with the data, so the lookup strategy depends on the table's size. A small
    table is broadcast to avoid a shuffle. Otherwise only the most frequent codes in use are
    broadcast and the rarer ones are joined, which keeps hot keys out of the join.

    Methods take the input's ``key`` columns. Keys must be non-null, and rows that share a key must
    be exact duplicates.
    """

    def __init__(self, table: DataFrame, dimensions: int = 100):
        self.table = table.select(*_CODE_KEY_COLUMNS, "embedding")
        self.dimensions = dimensions

    @cached_property
    def size_in_bytes(self) -> int:
        return self.table.agg(F.sum(self._row_bytes())).first()[0] or 0

    def embed(
        self,
        df: DataFrame,
        lists: Sequence[str],
        key: Sequence[str],
        clustered: bool = False,
    ) -> DataFrame:
        """Replace the ``lists`` columns with ``embedded`` (``EMBEDDED_TYPE``), in list order.

        A list's mean is the sum of its known codes' vectors divided by its total code count.
        Out-of-vocabulary codes therefore shrink the mean, which is zero if no code is known.

        The means are many times larger than the lists when written. ``clustered`` sorts within
        partitions so that equal means are close enough to compress; streams are not sorted.
        """
        coded_df, broadcast_vectors = self.attach(df, lists, key)
        if clustered and not coded_df.isStreaming:
            coded_df = _sort_partitions_by_lists(coded_df, lists)

        @arrow_udf(EMBEDDED_TYPE)
        def mean_vectors(coded: pa.Array) -> pa.Array:
            lookup_result = broadcast_vectors.look_up(coded)
            counts = (
                x.T.astype(np.int32)
                for x in (lookup_result.code_counts, lookup_result.known_counts)
            )
            fields = [
                *map(_as_lists, counts),
                _as_lists(broadcast_vectors.means(lookup_result)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["code_counts", "known_counts", "means"]
            )

        return coded_df.withColumn("embedded", mean_vectors("coded")).drop("coded")

    def embed_stacked(
        self, df: DataFrame, lists: Sequence[str], key: Sequence[str]
    ) -> DataFrame:
        """Like ``embed``, in long format: counts and ``embedding`` per ``key`` and ``list_name``."""
        exploded_lists = posexplode(lit(list(lists))).alias("place", "list_name")
        dimensions = self.dimensions
        return (
            self.embed(df, lists, key, clustered=True)
            .select(*key, "embedded", exploded_lists)
            .selectExpr(
                *key,
                "list_name",
                "embedded.code_counts[place] AS code_count",
                "embedded.known_counts[place] AS known_count",
                f"slice(embedded.means, place * {dimensions} + 1, {dimensions}) AS embedding",
            )
        )

    def attach(
        self, df: DataFrame, lists: Sequence[str], key: Sequence[str]
    ) -> tuple[DataFrame, BroadcastVectors]:
        """Replace the ``lists`` columns with ``coded``, and return the broadcast that pools it."""
        if self.size_in_bytes <= MAX_COPY_BYTES:
            broadcast_vectors = self._whole_copy
            df = repartition_for_parallelism(df, *key).withColumn("joined", lit(None))
        else:
            broadcast_vectors, rare_sums_df = self._copy_common_and_join_rare(
                df, lists, key
            )
            df = df.join(rare_sums_df, list(key), "left")
        # Unsplit strings serialize to Python much faster than arrays, and empty arrays than nulls.
        texts = struct(*[lower_or_empty(col(name)).alias(name) for name in lists])
        sums = coalesce(col("joined").cast(_JOINED_TYPE), array())
        coded = struct(texts.alias("texts"), sums.alias("joined"))
        return df.withColumn("coded", coded).drop("joined", *lists), broadcast_vectors

    def mark_known(self, codes: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a ``known`` column: whether each ``(list_name, code)`` is in the vocabulary."""
        vocabulary_df = self.table.select(*_CODE_KEY_COLUMNS, lit(True).alias("known"))
        joined_df = lookup_join(
            codes,
            vocabulary_df,
            _CODE_KEY_COLUMNS,
            spread_by,
            lookup_bytes=self.size_in_bytes,
        )
        return joined_df.fillna({"known": False})

    def project(self, weights: Mapping[str, np.ndarray]) -> "CodeVectors":
        """Multiply each vector by its list's weight matrix.

        A linear model gives the same margins whether vectors are projected before or after
        averaging, and a projected code needs one value per class instead of one per dimension.
        """
        num_classes = len(next(iter(weights.values())))

        @arrow_udf("array<double>")
        def project_embeddings(names: pa.Array, embeddings: pa.Array) -> pa.Array:
            vectors = embeddings.flatten().to_numpy().reshape(len(names), -1)
            projections = np.zeros((len(names), num_classes))
            for name, matrix in weights.items():
                list_mask = pc.equal(names, name).to_numpy(zero_copy_only=False)
                projections[list_mask] = vectors[list_mask] @ matrix.T
            return _as_lists(projections)

        table = self.table.withColumn(
            "embedding", project_embeddings("list_name", "embedding")
        )
        return CodeVectors(table, num_classes)

    @cached_property
    def _whole_copy(self) -> BroadcastVectors:
        return BroadcastVectors(self.table, self.dimensions)

    def _row_bytes(self) -> Column:
        value_bytes = 4 if dict(self.table.dtypes)["embedding"] == "array<float>" else 8
        return octet_length("code") + (value_bytes * self.dimensions + ENTRY_BYTES)

    def _copy_common_and_join_rare(
        self, df: DataFrame, lists: Sequence[str], key: Sequence[str]
    ) -> tuple[BroadcastVectors, DataFrame]:
        """Broadcast frequent codes, and count and sum the other known vectors per key and list."""
        exploded_codes = posexplode_outer("codes").alias("position", "code")
        codes = (
            unpivot_code_lists(df, lists, key)
            .select(*key, "list_name", exploded_codes)
            .dropna()
        )
        used_vectors_df = stage(
            self.table.join(
                codes.groupBy(*_CODE_KEY_COLUMNS).count(), _CODE_KEY_COLUMNS
            ),
            "vectors-in-use",
        )
        frequent_df, rare_df = split_by_frequency(
            used_vectors_df, "count", self._row_bytes(), MAX_COPY_BYTES
        )

        sums_sql = ", ".join(f"sum(embedding[{dim}])" for dim in range(self.dimensions))
        list_index = array_position(lit(list(lists)), col("list_name")) - 1
        rare_sums_df = (
            codes.join(
                broadcast(frequent_df.select(*_CODE_KEY_COLUMNS)),
                _CODE_KEY_COLUMNS,
                "left_anti",
            )
            .distinct()
            .join(rare_df, _CODE_KEY_COLUMNS)
            .groupBy(*key, "list_name")
            .agg(
                struct(list_index, count("*"), expr(f"array({sums_sql})")).alias(
                    "of_list"
                )
            )
            .groupBy(*key)
            .agg(collect_list("of_list").alias("joined"))
        )
        return BroadcastVectors(frequent_df, self.dimensions), rare_sums_df


def _sort_partitions_by_lists(coded_df: DataFrame, lists: Sequence[str]) -> DataFrame:
    """Sort within partitions by short lists and then all lists, before embedding widens the rows.

    Long lists rarely repeat, so using one as a leading sort key would scatter the later lists.
    """
    texts, hashes = col("coded.texts"), {}
    for index, name in enumerate(lists):
        codes = list_codes(texts[name])
        short_list_hash = when(
            size(codes) <= SHORT_LIST_CODES, xxhash64(sort_array(codes))
        )
        hashes[unique_column_name(coded_df, f"short_list_{index}")] = short_list_hash
    # Add the hashes as columns so they are computed once per row, not once per comparison.
    return (
        coded_df.withColumns(hashes).sortWithinPartitions(*hashes, texts).drop(*hashes)
    )


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
