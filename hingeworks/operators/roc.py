"""ROC curves and AUC per group, for groups of any size.

Input rows need a ``margin`` and a 0/1 ``label``; other rows are ignored. A cumulative sum over a
whole group would put the group in one partition, so margins are bucketed into quantile slices. Sums
run within each slice, and a second window over one row per slice supplies the offsets between them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    inline_outer,
    lit,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from hingeworks.functions.vectors import nested_literal
from hingeworks.operators.rows import limit_sketch_partitions

SLICES_PER_PARTITION = 16
MAX_SLICES = 50_000
MAX_UNSLICED_ROWS = 100_000
# Slices only affect load balancing, so a few tasks estimate their boundaries from sampled margins.
SAMPLE_FRACTION = 0.02
SAMPLE_TASKS = 256


def roc_area(
    scores: DataFrame, groups: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact AUC (``roc_area``) for each group.

    The AUC is the fraction of positive-negative pairs ranked correctly by margin, with ties
    counting half. It is null unless both labels occur. ``scores`` is read twice, unless its row
    count is given in ``rows`` and is too small to need slicing.
    """
    points_df = _with_tied_pairs(_count_labels_with_slices(scores, groups, rows))
    slices_df = _merge_margin_spans(points_df, [*groups, "slice"], "margin")
    return _merge_margin_spans(slices_df, groups, "slice").select(
        *groups, "positives", "negatives", _roc_auc()
    )


def roc_curve(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute TP/FP counts and rates per group at or above each distinct margin ``threshold``."""
    counts_df = _count_labels_with_slices(scores, groups)
    group_window = Window.partitionBy(*groups)
    higher_slices_window = group_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One offset row per slice, with a null margin, holds the totals of all higher slices.
    offsets_df = (
        counts_df.groupBy(*groups, "slice")
        .agg(F.sum("positives").alias("ones"), F.sum("negatives").alias("zeros"))
        .select(
            *groups,
            "slice",
            F.sum("ones").over(higher_slices_window).alias("positives"),
            F.sum("zeros").over(higher_slices_window).alias("negatives"),
            F.sum("ones").over(group_window).alias("all_positives"),
            F.sum("zeros").over(group_window).alias("all_negatives"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*groups, "slice")
        .orderBy(desc_nulls_first("margin"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    true_pos = F.sum("positives").over(cumulative_window)
    false_pos = F.sum("negatives").over(cumulative_window)
    return (
        counts_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *groups,
            col("margin").alias("threshold"),
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            try_divide(true_pos, F.max("all_positives").over(cumulative_window)).alias(
                "true_pos_rate"
            ),
            try_divide(false_pos, F.max("all_negatives").over(cumulative_window)).alias(
                "false_pos_rate"
            ),
        )
        .filter("threshold IS NOT NULL")
    )


def approx_roc_area(
    scores: DataFrame, groups: Sequence[str], error: float = 0.005
) -> DataFrame:
    """Approximate ``roc_area`` to within ``error``, in one pass that shuffles only sketches.

    Each label's margins are replaced by ``m`` evenly spaced quantiles. This shifts the label's
    CDF, and therefore the AUC, by at most ``1 / 2m`` plus the sketch's rank error, regardless of
    the margins' distribution or ties. The combined error of both labels is within 0.8 ``error``.
    """
    num_quantiles = math.ceil(2 / error)
    probabilities = nested_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )

    def compute_quantiles(label: int) -> Column:
        margins = when(col("label") == label, col("margin"))
        quantiles = percentile_approx(margins, probabilities, math.ceil(7 / error))
        points = transform(
            quantiles, lambda quantile: struct(quantile.alias("margin"), lit(label))
        )
        return coalesce(points, array())

    valid_df = limit_sketch_partitions(_filter_valid_scores(scores, groups))
    sketches_df = valid_df.groupBy(*groups).agg(
        count_if(col("label") == 1).alias("ones"),
        count_if(col("label") == 0).alias("zeros"),
        concat(compute_quantiles(0), compute_quantiles(1)).alias("points"),
    )
    passthrough_cols = [*groups, "ones", "zeros"]
    quantiles_df = sketches_df.select(
        *passthrough_cols, inline_outer("points").alias("margin", "label")
    )
    merged_df = _merge_margin_spans(
        _with_tied_pairs(_count_labels_by_margin(quantiles_df, passthrough_cols)),
        passthrough_cols,
        "margin",
    )
    return merged_df.select(*passthrough_cols, _roc_auc()).withColumnsRenamed(
        {"ones": "positives", "zeros": "negatives"}
    )


def _filter_valid_scores(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    # Adding 0.0 normalizes -0.0 to 0.0.
    margin = (col("margin") + 0.0).alias("margin")
    valid_df = scores.filter(
        "label IN (0, 1) AND margin IS NOT NULL AND NOT isnan(margin)"
    )
    return valid_df.select(*groups, margin, "label")


def _count_labels_by_margin(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scores.groupBy(*groups, "margin").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _count_labels_with_slices(
    scores: DataFrame, groups: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Count labels per distinct margin and add each margin's ``slice`` index."""
    valid_df = _filter_valid_scores(scores, groups)
    boundaries = (
        []
        if rows is not None and rows <= MAX_UNSLICED_ROWS
        else _compute_slice_boundaries(valid_df.select("margin"))
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="margin", outputCol="slice")
    return bucketizer.transform(_count_labels_by_margin(valid_df, groups)).withColumn(
        "slice", expr("int(slice)")
    )


def _compute_slice_boundaries(margins_df: DataFrame) -> list[float]:
    num_partitions = int(
        margins_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    probabilities = nested_literal(
        [i / num_slices for i in range(1, num_slices)], "array<double>"
    )
    sample_df = margins_df.sample(SAMPLE_FRACTION, seed=0).repartition(
        min(num_partitions, SAMPLE_TASKS)
    )
    return (
        sample_df.agg(
            percentile_approx("margin", probabilities, 2 * num_slices)
        ).first()[0]
        or []
    )


def _with_tied_pairs(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "right_pairs", col("positives") * 0.5 * col("negatives")
    )


def _merge_margin_spans(
    spans_df: DataFrame, groups: Sequence[str], order_col: str
) -> DataFrame:
    """Merge margin spans, counting each positive as concordant with all negatives in lower spans."""
    lower_spans_window = (
        Window.partitionBy(*groups)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(
        F.sum("negatives").over(lower_spans_window), lit(0)
    ).cast("double")
    return (
        spans_df.withColumn(
            "right_pairs", col("right_pairs") + col("positives") * negatives_below
        )
        .groupBy(*groups)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "right_pairs")
            ]
        )
    )


def _roc_auc() -> Column:
    total_pairs = col("positives").cast("double") * col("negatives")
    return try_divide("right_pairs", total_pairs).alias("roc_area")
