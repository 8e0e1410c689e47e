"""Train one binary SVM per group, handling heavily skewed group sizes."""

from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hingeworks.learning.blocks import SparseCodec
from hingeworks.learning.samples import ClusterSamples, Samples, TaskSamples
from hingeworks.learning.svm import SvmSpec, fit_svms
from hingeworks.operators.joins import lookup_join, stage_lookup
from hingeworks.operators.rows import create_report_df
from hingeworks.storage.scratch import stage

# Maximum group size for single-task training, measured in stored feature values.
VALUES_PER_TASK = 500_000
# Fixed per-row overhead, in the same unit.
ROW_OVERHEAD = 20
GROUPS_PER_WAVE = 512

_RESULT_COLUMNS = """
    samples bigint, positives bigint, trained boolean,
    intercept double, weights array<double>, train_error double
"""


def fit_per_group(
    df: DataFrame,
    group_col: str,
    key: str,
    num_features: int,
    strength: float,
    max_iterations: int,
) -> DataFrame:
    """Fit an SVM per group on ``label`` and sparse ``features``; single-class groups get no model.

    Group sizes are computed first. Each small group is shuffled to one task and trained there.
    Large groups stay distributed and train together in shared passes. Both give the same model.
    ``group_col`` must not contain nulls, and ``key`` must uniquely identify each row.
    """
    df = stage(df.select(group_col, key, "label", "features"), "grouped-samples")
    schema = (
        f"{group_col} {df.schema[group_col].dataType.simpleString()}, {_RESULT_COLUMNS}"
    )
    train = partial(_train_groups, strength, max_iterations)

    sizes_df = df.groupBy(group_col).agg(
        F.sum(size("features.indices") + ROW_OVERHEAD).alias("size")
    )
    oversized_df = sizes_df.where(col("size") > VALUES_PER_TASK).select(group_col)
    large_keys_df, large_keys_bytes = stage_lookup(oversized_df, "large-groups")
    if not large_keys_bytes:
        return _fit_in_tasks(df, group_col, num_features, train, schema)

    small_groups_df = lookup_join(
        df, large_keys_df, [group_col], [key], "left_anti", large_keys_bytes
    )
    results = [_fit_in_tasks(small_groups_df, group_col, num_features, train, schema)]
    names = (row[group_col] for row in large_keys_df.toLocalIterator())
    while batch := list(islice(names, GROUPS_PER_WAVE)):
        results.append(
            _fit_across_cluster(df, group_col, batch, num_features, train, schema)
        )
    return reduce(DataFrame.union, results)


def _fit_in_tasks(
    df: DataFrame, group_col: str, num_features: int, train, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_group(table: pa.Table) -> pa.Table:
        (result,) = train(
            TaskSamples(table, num_features, SparseCodec()),
            [table[group_col][0].as_py()],
        )
        return pa.table([[value] for value in result], schema=arrow_schema)

    train_df = df.select(
        group_col, lit(0).alias("part"), col("label").cast("int"), "features"
    )
    return train_df.groupBy(group_col).applyInArrow(fit_group, schema)


def _fit_across_cluster(
    df: DataFrame, group_col: str, names: list, num_features: int, train, schema: str
) -> DataFrame:
    train_df = df.where(col(group_col).isin(names)).sortWithinPartitions(group_col)
    part = array_position(lit(names), col(group_col)) - 1
    with ClusterSamples(train_df, num_features, SparseCodec(), part) as samples:
        return stage(
            create_report_df(df.sparkSession, train(samples, names), schema),
            "group-models",
        )


def _train_groups(
    strength: float, max_iterations: int, samples: Samples, names: list
) -> list[tuple]:
    """Train the groups and return one row each; ``names[i]`` is part ``i`` of ``samples``."""
    counts = samples.counts()
    specs = {
        part: SvmSpec(strength, max_iterations, parts=(part,))
        for part in range(len(names))
        if len(samples.labels([part])) > 1
    }
    fits = fit_svms(samples, specs)
    results = []
    for part, name in enumerate(names):
        model_fields = None, None, None
        if fit := fits.get(part):
            model = fit.model
            model_fields = (
                model.intercepts[0],
                model.weights[0].tolist(),
                fit.progress[0].train_error,
            )
        positives = counts.get((part, 1), 0)
        results.append(
            (
                name,
                counts.get((part, 0), 0) + positives,
                positives,
                bool(fit),
                *model_fields,
            )
        )
    return results
