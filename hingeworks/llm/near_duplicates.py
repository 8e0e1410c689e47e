"""Cluster near-duplicate documents using MinHash LSH with odd-sketch filtering.

Documents with identical shingle sets are deduplicated first. The rest share a bucket when they
match on a band. A component needs only enough edges to connect it, so a bucket's pairs are never
fully materialized. Instead, each pass pairs a document with its few nearest neighbours by odd
sketch that are in the same bucket but another component. Candidates are verified against the exact
shingle sets, and matching components are merged. A bucket is complete once it holds a single
component or has no candidates left, so every required edge is checked.

A document just below the threshold for a large component would eventually be paired with all its
members. After the first pass, full-set sketches prune these false positives before they are
materialized as rows.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hingeworks.llm import segments
from hingeworks.llm.components import connected_components
from hingeworks.llm.minhash import MinHash, min_shingle_differences
from hingeworks.llm.texts import chunks, text_or_empty, with_computed_columns
from hingeworks.operators.joins import fits_broadcast, lookup_join, stage_lookup
from hingeworks.storage.scratch import stage

# Approximate block size for splitting buckets. A task compares two blocks (a tile) at a time.
BLOCK_MEMBERS = 128
_MORE_PROPOSALS = 16
_PAIRS_PER_BATCH = 2**19


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest key in the row's connected component, and ``kept`` is true if
    that is the row's own key. Matching is case-insensitive for ASCII letters only. A row is never
    matched, and so is kept, if it has no words or its key is null or maps to multiple shingle sets.
    Duplicate rows produce duplicate results, other columns are ignored, and empty input returns an
    empty result.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    signatures = _compute_signatures(texts, minhash)
    linkable = col("linkable")
    signature_aggs = [
        any_value(name).alias(name) for name in ("size", "buckets", "sketch")
    ]
    shingle_sets = signatures.filter(linkable).groupBy("digest")
    shingle_sets = stage(
        shingle_sets.agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *signature_aggs
        ),
        "sets",
    )

    groups = _with_components(
        shingle_sets, _find_duplicate_components(shingle_sets, texts, minhash)
    )
    groups = groups.filter("copies > 1 OR component != id").select(
        "digest", "component"
    )
    groups, size_bytes = stage_lookup(groups, "groups")
    grouped = lookup_join(signatures, groups, ["digest"], ["id"], "left", size_bytes)
    component = coalesce(when(linkable, col("component")), "id")
    return grouped.select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, preserving all columns.

    Rows sharing that key are also deduplicated. All rows with a null key are retained.
    """
    duplicates, size_bytes = stage_lookup(
        near_duplicate_groups(docs, key, text, minhash)
        .groupBy(key)
        .agg(F.max("kept").alias("kept"), F.count(key).alias("rows"))
        .filter("rows > 1 OR NOT kept")
        .drop("rows"),
        "surplus",
    )
    duplicates = broadcast(duplicates) if fits_broadcast(size_bytes) else duplicates
    join_condition = docs[key] == duplicates[key]
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    duplicate_key_docs = docs.join(
        duplicates.filter("kept"), join_condition, "left_semi"
    )
    return unique_docs.union(duplicate_key_docs.dropDuplicates([key]))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``id``, the ``MinHash.sign`` outputs and a ``linkable`` flag."""
    schema = "size long, digest binary, buckets array<long>, sketch binary"
    signatures = stage(
        with_computed_columns(texts, col("text"), schema, minhash.sign).drop("text"),
        "signed",
    )
    digests_differ = F.min(xxhash64("digest")) < F.max(xxhash64("digest"))
    ambiguous = (
        signatures.groupBy("id")
        .agg(digests_differ.alias("ambiguous"))
        .filter("ambiguous")
    )
    ambiguous, size_bytes = stage_lookup(ambiguous, "ambiguous-ids")
    linkable = expr("size > 0 AND id IS NOT NULL AND ambiguous IS NULL")
    flagged = lookup_join(signatures, ambiguous, ["id"], ["digest"], "left", size_bytes)
    return flagged.withColumn("linkable", linkable)


def _find_duplicate_components(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``id`` and ``component`` for each shingle set connected to one with a smaller id."""
    members = _bucket_members(shingle_sets)
    candidate_ids = _distinct_ids(members)
    texts = stage(
        texts.join(candidate_ids, "id", "left_semi").dropDuplicates(["id"]), "suspects"
    )
    sketches = shingle_sets.join(candidate_ids, "id", "left_semi")
    sketches = sketches.select("id", "size", "sketch", lit(b"").alias("full"))

    tiles = _build_diagonal_tiles(members)
    pending = members.filter(col("others") > BLOCK_MEMBERS).select("bucket")
    components = checked_pairs = shingle_sets.sparkSession.range(0).select(
        "id", col("id").alias("component")
    )
    for iteration in itertools.count():
        candidates = _generate_candidate_pairs(
            tiles.join(sketches, "id"), minhash, _MORE_PROPOSALS**iteration
        )
        pairs = candidates.filter(isnull("bucket")).select("first", "second")
        edges = _verify_candidate_pairs(pairs.subtract(checked_pairs), texts, minhash)
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
        checked_pairs = checked_pairs.union(pairs)

        pending, size_bytes = stage_lookup(
            pending.union(candidates.select("bucket")).distinct(), "open"
        )
        members = lookup_join(
            members, pending, ["bucket"], ["id"], "left_semi", size_bytes
        )
        members, max_others = _compute_bucket_stats(
            _with_components(members.select("bucket", "id"), components)
        )
        if iteration == 0 and max_others > BLOCK_MEMBERS:
            members, max_others = _compute_bucket_stats(
                _prune_unmatchable_members(members, texts, minhash)
            )
        if not max_others:
            return components
        if iteration == 0:
            remaining = texts.join(_distinct_ids(members), "id", "left_semi")
            sketches = _with_full_sketches(sketches, remaining, minhash)
        tiles = _build_tiles(members)
        pending = pending.limit(0)


def _bucket_members(shingle_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and bucket size (``others``) for buckets with multiple members."""
    entries = shingle_sets.select(explode("buckets").alias("bucket"), "id")
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("others")).filter("others > 1")
    )
    members = lookup_join(
        entries, stage(shared_buckets, "buckets"), ["bucket"], ["id"], "inner"
    )
    return stage(members, "members")


def _with_full_sketches(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    full_sketches = with_computed_columns(
        texts, col("text"), "full binary", lambda t: [minhash.full_sketches(t)]
    )
    return stage(
        sketches.drop("full").join(full_sketches.drop("text"), "id"), "sketches"
    )


def _distinct_ids(df: DataFrame) -> DataFrame:
    """Return distinct ids for filtering texts, broadcast if small to avoid shuffling the texts."""
    ids, size_bytes = stage_lookup(df.select("id").distinct(), "ids")
    return broadcast(ids) if fits_broadcast(size_bytes) else ids


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _compute_bucket_stats(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-component buckets and the maximum ``others`` among them.

    ``major`` is a bucket's largest component, ``majors`` is its member count in that bucket, and
    ``others`` counts the remaining members.
    """
    members = members.select("bucket", "id", "component")
    stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("major"),
            F.max("count").alias("majors"),
            (F.sum("count") - F.max("count")).alias("others"),
        )
        .filter("others > 0")
    )
    metrics = Observation()
    stats, size_bytes = stage_lookup(
        stats.observe(metrics, F.max("others").alias("most")), "census"
    )
    if not size_bytes:
        return members.limit(0), 0
    with_stats = lookup_join(members, stats, ["bucket"], ["id"], "inner", size_bytes)
    return stage(with_stats, "members"), metrics.get["most"]


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Remove documents from oversized buckets where they provably have no match.

    Shared boilerplate fills buckets with otherwise unrelated texts. A match requires at least
    ``percent`` of a text's shingles to occur in another component, which can be counted in linear
    time.
    """
    is_oversized = col("others") > BLOCK_MEMBERS
    candidates = members.filter(is_oversized).select("id", "component").distinct()

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in chunks(batch["text"]):
                hashes, sizes = minhash.shingle_hashes(chunk)
                doc_rows = batch.select(["id", "component"]).take(
                    offset + segments.owners(sizes)
                )
                yield doc_rows.append_column("shingle", pa.array(hashes.view(np.int64)))
                offset += len(chunk)

    schema = "id long, component long, shingle long"
    shingles = stage(
        texts.join(candidates, "id").mapInArrow(explode_shingles, schema), "shingles"
    )
    common = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("common")
    )
    common, size_bytes = stage_lookup(common.filter("common"), "common-shingles")
    matchable_flags = (
        lookup_join(shingles, common, ["shingle"], ["id"], "left", size_bytes)
        .groupBy("id")
        .agg(
            (100 * F.count("common") >= minhash.percent * F.count("*")).alias(
                "sociable"
            )
        )
    )
    remaining = members.join(matchable_flags, "id", "left").filter(
        ~is_oversized | col("sociable")
    )
    return stage(remaining, "members")


def _blocks(count: str) -> Column:
    return ceil(col(count) / BLOCK_MEMBERS)


def _block_id(count: str) -> Column:
    return pmod(xxhash64("bucket", "id"), _blocks(count))


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Pair each block only with itself; across all bands, this suffices to form large components."""
    block = _block_id("others")
    tile = struct(block.alias("left"), block.alias("right"))
    return members.withColumns({"component": col("id"), "block": block, "tile": tile})


def _build_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its block pairs, skipping pairs within the largest component.

    This keeps the cost linear for a bucket with one large component and few other members.
    """
    is_major = col("component") == col("major")
    block = when(is_major, _blocks("others") + _block_id("majors")).otherwise(
        _block_id("others")
    )
    n_partners = _blocks("others") + when(is_major, 0).otherwise(_blocks("majors"))
    partner = explode(sequence(lit(0), n_partners - 1)).alias("partner")
    paired = members.select("bucket", "id", "component", block.alias("block"), partner)
    left = least("block", "partner")
    right = greatest("block", "partner")
    return paired.withColumn("tile", struct(left.alias("left"), right.alias("right")))


def _generate_candidate_pairs(
    tiles: DataFrame, minhash: MinHash, proposals: int
) -> DataFrame:
    """Return (``first``, ``second``) id pairs, plus a row per ``bucket`` with candidates left."""
    member = struct("id", "component", "size", "sketch", "full")
    tile_members = tiles.groupBy("bucket", "tile").agg(
        collect_list(when(col("block") == col("tile.left"), member)).alias("left"),
        collect_list(when(col("block") != col("tile.left"), member)).alias("right"),
    )
    right_members = expr("if(tile.left = tile.right, `left`, `right`)")
    candidates = tile_members.select(
        "bucket", "left", right_members.alias("right")
    ).mapInArrow(
        partial(_compare_tiles, minhash, proposals),
        "first long, second long, bucket long",
    )
    return stage(candidates.distinct(), "proposals")


def _compare_tiles(
    minhash: MinHash, proposals: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_left, n_right = (
            pc.list_value_length(batch[side]).to_numpy() for side in ("left", "right")
        )
        for chunk in segments.slice_by_size(
            n_left.astype(np.int64) * n_right, _PAIRS_PER_BATCH
        ):
            pairs, buckets = _find_nearest_candidates(minhash, proposals, batch[chunk])
            null_ids, null_buckets = (
                pa.nulls(len(rows), pa.int64()) for rows in (buckets, pairs)
            )
            yield pa.record_batch(
                [*pairs.T, null_buckets], ["first", "second", "bucket"]
            )
            yield pa.record_batch(
                [null_ids, null_ids, buckets], ["first", "second", "bucket"]
            )


def _find_nearest_candidates(
    minhash: MinHash, proposals: int, tiles: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each left member's nearest right candidates, and the buckets with candidates left."""
    n_left, n_right = (
        pc.list_value_length(tiles[side]).to_numpy() for side in ("left", "right")
    )
    left, right = (_columns(tiles[side], minhash) for side in ("left", "right"))
    tile_idx = segments.owners(n_left)
    left_idx = segments.owners(n_right[tile_idx])
    right_idx = segments.lengths_to_offsets(n_right)[tile_idx][
        left_idx
    ] + segments.positions(n_right[tile_idx])

    sizes = left["size"][left_idx], right["size"][right_idx]
    is_eligible = minhash.reaches_threshold(np.minimum(*sizes), *sizes)
    is_eligible &= left["component"][left_idx] != right["component"][right_idx]
    left_idx = left_idx[is_eligible]
    right_idx = right_idx[is_eligible]
    distances = np.zeros(len(left_idx), np.int32)
    for left_words, right_words in zip(left["sketch"], right["sketch"]):
        distances += np.bitwise_count(left_words[left_idx] ^ right_words[right_idx])

    is_close = distances <= minhash.max_distance
    left_idx = left_idx[is_close]
    right_idx = right_idx[is_close]
    distances = distances[is_close]
    sizes = left["size"][left_idx], right["size"][right_idx]
    differences = min_shingle_differences(
        left["full"], right["full"], left_idx, right_idx
    )
    order = np.lexsort((right["id"][right_idx], distances, differences, left_idx))
    order = order[
        minhash.reaches_threshold((sum(sizes) - differences) // 2, *sizes)[order]
    ]
    left_idx = left_idx[order]
    right_idx = right_idx[order]
    in_top_k = segments.positions(np.bincount(left_idx)) < proposals
    pairs = np.column_stack(
        [left["id"][left_idx[in_top_k]], right["id"][right_idx[in_top_k]]]
    )
    pending_buckets = tiles["bucket"].to_numpy()[tile_idx[left_idx[~in_top_k]]]
    return np.unique(np.sort(pairs, axis=1), axis=0), np.unique(pending_buckets)


def _columns(members: pa.ListArray, minhash: MinHash) -> dict:
    flat = members.flatten()
    columns = {
        name: flat.field(name).to_numpy() for name in ("id", "component", "size")
    }
    sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint64)
    sketches_by_word = sketches.reshape(-1, minhash.sketch_words).T.copy()
    return columns | {"sketch": sketches_by_word, "full": flat.field("full")}


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(minhash.shingles)
        for batch in batches:
            is_match = []
            for left, right in zip(batch["first_text"], batch["second_text"]):
                left = get_shingles(left.as_py())
                right = get_shingles(right.as_py())
                is_match.append(
                    minhash.reaches_threshold(len(left & right), len(left), len(right))
                )
            yield batch.select(["first", "second"]).filter(
                pa.array(is_match, pa.bool_())
            )

    pairs = stage(pairs, "pairs")
    candidate_ids = _distinct_ids(
        pairs.select(explode(array("first", "second")).alias("id"))
    )
    texts = texts.join(candidate_ids, "id", "left_semi").select(
        "id", col("text").cast("binary")
    )
    for side in ("second", "first"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return stage(pairs.mapInArrow(verify_batches, "first long, second long"), "links")
