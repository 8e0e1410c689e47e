"""General DataFrame helpers for deduplication, checksums, partitioning and reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TINY_BYTES = 2**20
_SPLIT_BYTES = 2 * 2**20
_MAX_SKETCHES = 10_000


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values per key. Nulls sort lowest.

    Uses an aggregate instead of a window, so hot keys reduce to one row per task before shuffling.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("newest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "newest.*")
        .select(*df.columns)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checksum(df: DataFrame) -> str:
    """Compute a checksum of all rows, independent of row order and partitioning."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (df[name].isNull(), df[name])
    ]
    count, total = df.agg(
        F.count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(28)"))
    ).first()
    return f"{count}:{total}"


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition input with few file splits across all cores before expensive per-row work.

    Skips the shuffle if the input is large enough to saturate the cluster or too small to benefit.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = max(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    has_few_splits = (
        _TINY_BYTES < max_bytes < cores * _SPLIT_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores, *partition_cols) if has_few_splits else df


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of models or metrics, coalesced so it is written as one file."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of partitions, since a single task merges all of a group's sketches."""
    return df.coalesce(
        max(_MAX_SKETCHES, df.sparkSession.sparkContext.defaultParallelism)
    )
