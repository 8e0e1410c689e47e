"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from hingeworks.operators.rows import create_report_df, unique_column_name
from hingeworks.storage.scratch import stage

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_CELL = 16
MAX_PUSHED_KEYS = 500
ROWS_PER_SALT = 50_000
SAMPLE_FRACTION = 0.01
# A key outside the 10,000 most frequent covers under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000


def fits_broadcast(size_in_bytes: int | None) -> bool:
    return size_in_bytes is not None and size_in_bytes <= BROADCAST_BYTES


def measure(df: DataFrame) -> int:
    """Estimate the broadcast size, in bytes, of a table of scalars and strings."""
    return df.agg(_total_bytes(df)).first()[0] or 0


def stage_lookup(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Stage a table of scalars and strings, estimating its broadcast size in the same pass."""
    observation = Observation()
    staged_df = stage(df.observe(observation, _total_bytes(df)), purpose)
    return staged_df, observation.get["bytes"] or 0


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key appears in the single-column ``keys_df``.

    The key range, or the keys themselves if there are few, is pushed down to the scan, which skips
    most of a table sorted by that key. ``df`` isn't shuffled as long as the keys can be broadcast.
    """
    (key_col,) = keys_df.columns
    keys_df = keys_df.dropna()
    stats_df = keys_df.agg(
        count("*"), F.min(key_col), F.max(key_col), _total_bytes(keys_df)
    )
    num_keys, min_key, max_key, size_in_bytes = stats_df.first()
    if num_keys <= MAX_PUSHED_KEYS and fits_broadcast(size_in_bytes or 0):
        return df.filter(col(key_col).isin([key for (key,) in keys_df.collect()]))
    in_range_df = df.filter(col(key_col).between(min_key, max_key))
    return lookup_join(
        in_range_df,
        keys_df.distinct(),
        [key_col],
        spread_by,
        "left_semi",
        size_in_bytes,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per ``key``.

    The lookup is broadcast if ``lookup_bytes`` is known and small enough. Otherwise hot keys are
    salted with a hash of ``spread_by``, and only their lookup rows are replicated. Hot keys are
    detected by sampling, which affects partitioning but never the join result.
    """
    key = list(key)
    if fits_broadcast(lookup_bytes):
        return df.join(broadcast(lookup_df), key, how)
    unsalted_join_df = df.join(lookup_df, key, how)
    hot_keys_df = _find_hot_keys(df, key)
    if hot_keys_df is None:
        return unsalted_join_df
    salt_col = unique_column_name(unsalted_join_df, "_salt")
    row_hash = xxhash64(*[df[name] for name in spread_by])
    salted_df = _with_salt(df, hot_keys_df, key, salt_col, lambda n: pmod(row_hash, n))
    replicated_df = _with_salt(lookup_df, hot_keys_df, key, salt_col, _explode_salts)
    return salted_df.join(replicated_df, [*key, salt_col], how).drop(salt_col)


def split_by_frequency(
    df: DataFrame, frequency_col: str, cost: Column, budget: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the most frequent rows whose total ``cost`` fits ``budget``, and the rest.

    The cutoff comes from a histogram of a few hundred frequency buckets, avoiding a global sort.
    """
    bucket = floor(8 * log2(frequency_col))
    cutoff = -1
    for bucket_id, bucket_cost in sorted(
        df.groupBy(bucket).agg(F.sum(cost)).collect(), reverse=True
    ):
        budget -= bucket_cost
        if budget < 0:
            cutoff = bucket_id
            break
    return df.filter(bucket > cutoff), df.filter(bucket <= cutoff)


def _total_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [f"zeroifnull(octet_length({name}))" for name in variable_width_cols]
    row_bytes = " + ".join([str(BYTES_PER_CELL * len(df.columns)), *length_exprs])
    return expr(f"sum({row_bytes}) AS bytes")


def _find_hot_keys(df: DataFrame, key: list[str]) -> DataFrame | None:
    num_salts = ceil(count("*") / (SAMPLE_FRACTION * ROWS_PER_SALT)).alias("_salts")
    hot_keys_df = (
        df.select(*[col(name).alias(f"_hot_{name}") for name in key])
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*[f"_hot_{name}" for name in key])
        .agg(num_salts)
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.collect()
    return (
        create_report_df(df.sparkSession, hot_keys, hot_keys_df.schema.toDDL())
        if hot_keys
        else None
    )


def _with_salt(
    df: DataFrame,
    hot: DataFrame,
    key: list[str],
    salt_col: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add ``salt_col`` by applying ``salt_fn`` to the number of salts for each row's key."""
    join_condition = reduce(
        and_, [df[name].eqNullSafe(hot[f"_hot_{name}"]) for name in key]
    )
    joined_df = df.join(broadcast(hot), join_condition, "left")
    return joined_df.select(
        df["*"], salt_fn(coalesce(hot["_salts"], lit(1))).alias(salt_col)
    )


def _explode_salts(salts: Column) -> Column:
    return explode(sequence(lit(0), salts - 1))
