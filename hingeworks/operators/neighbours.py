"""Exact k-nearest-neighbour search over code embeddings by cosine similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from hingeworks.operators.joins import lookup_join
from hingeworks.storage.scratch import stage

CODES_PER_TILE = 2048
TIE_DECIMALS = 9
# Every task receives one vector per tile. This caps that data, allowing about 200 million codes.
MAX_TILES = 100_000

_ANGLE_SLACK = 1e-4
_CODE_COLUMNS = ["list_name", "code", "embedding"]
_MATCH_SCHEMA = (
    "list_name string, code string, neighbour string, cosine double, closeness double"
)
_CONE_SCHEMA = "list_name string, tile bigint, embedding array<double>, radius double"


def nearest_codes(vectors: DataFrame, count: int = 5) -> DataFrame:
    """Return ``(list_name, code, place, neighbour, cosine)`` for each code's top ``count`` matches.

    Self-matches and zero vectors are excluded. Cosines are compared to ``TIE_DECIMALS`` decimal
    places, and ties go to the code that sorts first.

    Each list's codes are clustered into tiles, each with a bounding cone. A code first searches its
    own tile, then only the tiles whose cone is at least as close as the neighbours found there.
    The pairwise cross product is never materialized as rows and no task holds more than two tiles.
    Pruning improves with cluster quality; for unstructured vectors, all tile pairs are compared.
    """
    nonzero_df = vectors.select(*_CODE_COLUMNS).filter(
        exists("embedding", lambda value: value != 0)
    )
    tiled_df = stage(_assign_tiles(nonzero_df), "code-tiles")
    by_tile = tiled_df.groupBy("list_name", "tile")

    def match_within_tile(tile: pa.Table) -> pa.Table:
        return _best_matches(tile, tile, count)

    def match_across_tiles(tile_pair: pa.Table) -> pa.Table:
        is_query = tile_pair["asks"]
        return _best_matches(
            tile_pair.filter(is_query), tile_pair.filter(pc.invert(is_query)), count
        )

    local_matches_df = stage(
        by_tile.applyInArrow(match_within_tile, _MATCH_SCHEMA), "tile-matches"
    )
    cones = _one_per_tile(by_tile.applyInArrow(_compute_bounding_cone, _CONE_SCHEMA))
    cosine_threshold = when(F.count("*") >= count, F.min("cosine")).alias("bar")
    thresholds_df = tiled_df.join(
        local_matches_df.groupBy("list_name", "code").agg(cosine_threshold),
        _CODE_COLUMNS[:2],
        "left",
    )
    candidate_tiles_udf = arrow_udf(
        partial(_find_candidate_tiles, cones), "array<bigint>"
    )
    candidate_tiles = candidate_tiles_udf(
        "list_name", "embedding", coalesce("bar", lit(-1.0))
    )
    probes_df = stage(
        thresholds_df.select(*_CODE_COLUMNS, "tile", candidate_tiles.alias("hosts")),
        "tile-visits",
    )

    tile_pair_cols = ["list_name", "guests", "hosts"]
    queries_df = probes_df.select(
        *_CODE_COLUMNS, col("tile").alias("guests"), explode("hosts").alias("hosts")
    ).filter("guests != hosts")
    candidates_df = tiled_df.withColumnRenamed("tile", "hosts").join(
        queries_df.select(*tile_pair_cols).distinct(), ["list_name", "hosts"]
    )
    combined_df = queries_df.selectExpr("*", "true AS asks").unionByName(
        candidates_df.selectExpr("*", "false AS asks")
    )
    matches_df = local_matches_df.union(
        combined_df.groupBy(*tile_pair_cols).applyInArrow(
            match_across_tiles, _MATCH_SCHEMA
        )
    )
    rank_window = Window.partitionBy("list_name", "code").orderBy(
        desc("closeness"), "neighbour"
    )
    return (
        matches_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("list_name", "code", "place", "neighbour", "cosine")
    )


def _assign_tiles(codes: DataFrame) -> DataFrame:
    """Add ``tile`` by clustering on the nearest hash-sampled pivot and splitting large clusters."""
    pivots = _one_per_tile(codes.filter(xxhash64("code") % CODES_PER_TILE == 0))

    @arrow_udf("bigint")
    def find_nearest_pivot(names: pa.Array, embeddings: pa.Array) -> pa.Array:
        pivot_indices = (
            np.append(angles, np.inf).argmin()
            for angles in _angles(names, embeddings, pivots)
        )
        return pa.array(pivot_indices, pa.int64())

    cluster_cols = ["list_name", "pivot"]
    clustered_df = codes.withColumn(
        "pivot", find_nearest_pivot("list_name", "embedding")
    )
    split_counts_df = clustered_df.groupBy(*cluster_cols).agg(
        ceil(F.count("*") / CODES_PER_TILE).alias("parts")
    )
    split_index = pmod(xxhash64("pivot", "code"), col("parts"))
    tile = (shiftleft("pivot", 32) + split_index).alias("tile")
    return lookup_join(
        clustered_df, split_counts_df, cluster_cols, ["code"], "inner"
    ).select(*_CODE_COLUMNS, tile)


def _one_per_tile(df: DataFrame) -> pa.Table:
    table = df.limit(MAX_TILES + 1).toArrow()
    if len(table) > MAX_TILES:
        raise ValueError(
            f"the codes make more than {MAX_TILES} tiles; search list by list"
        )
    return table


def _compute_bounding_cone(tile: pa.Table) -> pa.Table:
    unit_vectors = _to_normalized_matrix(tile["embedding"])
    axis = unit_vectors.sum(axis=0)
    axis = axis / np.linalg.norm(axis) if axis.any() else unit_vectors[0]
    radius = np.arccos((unit_vectors @ axis).min().clip(-1, 1))
    tile_key = tile.select(["list_name", "tile"]).slice(0, 1)
    return tile_key.append_column("embedding", [[axis]]).append_column(
        "radius", [[radius]]
    )


def _find_candidate_tiles(cones, names, embeddings, bars):
    max_angles = np.arccos(bars.to_numpy().clip(-1, 1)) + _ANGLE_SLACK
    tiles = cones["tile"].to_numpy()
    radii = cones["radius"].to_numpy()
    angles_and_limits = zip(_angles(names, embeddings, cones), max_angles)
    return pa.array(
        [tiles[angles - radii <= max_angle] for angles, max_angle in angles_and_limits],
        pa.list_(pa.int64()),
    )


def _angles(names: pa.Array, embeddings: pa.Array, references: pa.Table):
    """Yield each code's angles to all reference vectors, with infinity for those of other lists."""
    if not len(references):
        yield from np.empty((len(names), 0))
        return
    axes = _to_normalized_matrix(references["embedding"]).T
    lists = pc.unique(references["list_name"])
    reference_list_ids = pc.index_in(references["list_name"], lists).to_numpy()
    query_list_ids = pc.index_in(names, lists).fill_null(-1).to_numpy()
    batch_size = max(1, CODES_PER_TILE**2 // len(references))
    for start in range(0, len(names), batch_size):
        cosines = (
            _to_normalized_matrix(embeddings[start : start + batch_size]) @ axes
        ).clip(-1, 1)
        yield from np.where(
            query_list_ids[start : start + batch_size, None] == reference_list_ids,
            np.arccos(cosines),
            np.inf,
        )


def _best_matches(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    candidates = candidates.sort_by("code")
    cosines = (
        _to_normalized_matrix(queries["embedding"])
        @ _to_normalized_matrix(candidates["embedding"]).T
    )
    rounded_cosines = cosines.round(TIE_DECIMALS)
    self_indices = (
        pc.index_in(queries["code"], candidates["code"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    rounded_cosines[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

    # Sort only entries at or above each row's k-th best; candidates are already sorted by code.
    k = min(count, len(candidates))
    thresholds = np.partition(rounded_cosines, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(
        (rounded_cosines >= thresholds) & np.isfinite(rounded_cosines)
    )
    order = np.lexsort((columns, -rounded_cosines[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    rows, columns = rows[top_k], columns[top_k]
    return pa.table(
        {
            "list_name": queries["list_name"].take(rows),
            "code": queries["code"].take(rows),
            "neighbour": candidates["code"].take(columns),
            "cosine": cosines[rows, columns],
            "closeness": rounded_cosines[rows, columns],
        }
    )


def _to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
