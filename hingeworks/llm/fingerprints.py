"""Bottom-k sketches of word shingles, using only built-in Spark SQL functions.

A sketch is the ascending array of the ``k`` smallest hashes of a text's shingles. Hashes are
uniformly distributed, so sketches sample shingles randomly but consistently across texts. The
sketch of a union is the ``k`` smallest distinct hashes of the individual sketches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hingeworks.llm.texts import WORD_PATTERN

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Only sketches with the same settings are comparable.

    Estimates are exact for texts with fewer than ``k`` shingles. Otherwise, Jaccard similarity
    has a standard error of at most ``0.5 / sqrt(k)``. A null sketch gives null estimates.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self):
        if self.k < 2 or min(self.shingle_words, self.part_shingles) < 1:
            raise ValueError(
                "k must be at least 2, and shingles and parts must not be empty"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a full text, ignoring case and whitespace differences.

        A text shorter than a shingle is treated as one shingle. A null or blank text gives an
        empty sketch. Long texts are processed in chunks to bound the size of each sort.
        """

        def sketch_words(words: Column) -> Column:
            last_start = greatest(size(words) - self.shingle_words + 1, lit(1))

            def hash_shingle(start: Column) -> Column:
                hashed = xxhash64(F.slice(words, start, self.shingle_words))
                return shiftrightunsigned(hashed, 1)

            def merge_chunk(acc: Column, start: Column) -> Column:
                starts = sequence(
                    start, least(start + self.part_shingles - 1, last_start)
                )
                return self.merge(acc, transform(starts, hash_shingle))

            chunk_starts = sequence(lit(1), last_start, lit(self.part_shingles))
            merged = aggregate(chunk_starts, _empty_sketch(), merge_chunk)
            return when(size(words) > 0, merged).otherwise(_empty_sketch())

        return _evaluate_once(
            regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = (self.k - 1) * (float(_MAX_HASH) / self._horizon(sketch))
        return when(size(sketch) >= self.k, estimate).otherwise(array_size(sketch))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""

        def compute_jaccard(overlap: Column) -> Column:
            union_size = (
                self._seen_by(left, right) + self._seen_by(right, left) - overlap
            )
            return when(
                overlap.isNotNull(), coalesce(try_divide(overlap, union_size), lit(1.0))
            )

        return _evaluate_once(array_size(array_intersect(left, right)), compute_jaccard)

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of ``inner``'s shingles in ``outer``; 1 if ``inner`` is empty.

        Returns null if ``outer`` is so much larger that all ``inner`` hashes exceed its threshold.
        """
        overlap = array_size(array_intersect(inner, outer))
        fraction = try_divide(overlap, self._seen_by(inner, outer))
        return when((size(inner) == 0) & outer.isNotNull(), 1.0).otherwise(fraction)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which a sketch retains every shingle hash of its text."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _seen_by(self, sketch: Column, other: Column) -> Column:
        return array_size(F.filter(sketch, lambda value: value <= self._horizon(other)))


def fingerprint_texts(
    df: DataFrame, text: str = "text", sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add or replace the ``sketch`` and ``distinct_shingles`` columns.

    Identical texts get identical sketches, and duplicate rows are preserved. Requires no shuffle.
    """
    sketched_df = df.withColumn("sketch", sketcher.sketch(col(text)))
    return sketched_df.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(col("sketch"))
    )


def merge_sketches(
    df: DataFrame,
    key: str,
    sketch: str = "sketch",
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Merge sketches by ``key``, for example chapters by book or documents by source.

    Null keys form their own group, and null sketches count as empty. To avoid skew, deduplication
    shuffles on the hash as well as the key, and each task then emits at most ``k`` hashes per key.
    """
    hash_window = Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
    return (
        df.select(col(key).alias("key"), explode_outer(sketch).alias("hash"))
        .distinct()
        .withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= sketcher.k)
        .groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, sketch)
    )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _empty_sketch() -> Column:
    return array().cast("array<long>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it repeatedly."""
    return transform(array(value), func)[0]
