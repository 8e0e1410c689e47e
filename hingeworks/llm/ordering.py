"""Running aggregates over ordered groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, isnull, lit, spark_partition_id

from hingeworks.storage.scratch import stage


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add an exclusive running aggregate for each of ``values``; null on a group's first row.

    ``agg_func`` must be associative and commutative, like ``sum`` or ``max``. Rows are
    range-partitioned so that a skewed group spreads over many tasks. Each partition starts from the
    aggregate of the group's preceding partitions, and only those per-partition subtotals are
    combined in a single task. The partitions are staged because recomputing them could change the
    range boundaries.
    """
    partitioned = df.withColumns(values).repartitionByRange(*group_cols, *order_cols)
    staged = stage(partitioned.withColumn("_slice", spark_partition_id()), "slices")

    def aggregate_preceding(window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_func(name).over(preceding) for name in values}

    carry_rows = (
        staged.groupBy(*group_cols, "_slice")
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns(
            aggregate_preceding(Window.partitionBy(*group_cols).orderBy("_slice"))
        )
        .withColumn("_carried", lit(True))
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        desc("_carried"), *order_cols
    )
    return (
        staged.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(partition_window))
        .filter(isnull("_carried"))
        .drop("_slice", "_carried")
    )
