"""Classification metrics.

All metrics are computed from *class pairs*: rows of ``true_class``, ``predicted_class`` and a
``pairs`` count. ``to_class_pairs`` builds them from one row per prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

TIE_DECIMALS = 9


def to_class_pairs(predictions_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Convert rows of ``label`` and ``prediction`` to class pairs for the metric functions."""
    return predictions_df.select(
        *groups,
        col("label").alias("true_class"),
        col("prediction").alias("predicted_class"),
        lit(1).alias("pairs"),
    )


def accuracy(pairs_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ``pairs``, ``correct``, ``accuracy`` and ``error`` for each group."""
    return (
        pairs_df.groupBy(*groups)
        .agg(F.sum("pairs").alias("pairs"), F.sum(_correct_pairs()).alias("correct"))
        .withColumn("accuracy", expr("correct / pairs"))
        .withColumn("error", expr("(pairs - correct) / pairs"))
    )


def confusion_matrix(pairs_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build each group's square, zero-filled matrix over all its true and predicted classes."""
    class_cols = ["true_class", "predicted_class"]
    matrices_df = (
        _count_confusion_cells(pairs_df, groups)
        .groupBy(*groups)
        .agg(
            collect_list(struct(*class_cols, "pairs")).alias("cells"),
            array_union(*[collect_set(name) for name in class_cols]).alias("classes"),
        )
    )

    def build_zero_row(true_class: Column) -> Column:
        zero = lit(0).cast("bigint").alias("pairs")
        return transform(
            "classes",
            lambda predicted_class: struct(
                true_class.alias(class_cols[0]),
                predicted_class.alias(class_cols[1]),
                zero,
            ),
        )

    padded_cells = concat("cells", flatten(transform("classes", build_zero_row)))
    return _count_confusion_cells(
        matrices_df.select(*groups, inline(padded_cells)), groups
    )


def class_scores(pairs_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each group and ``class``. Undefined ratios are 0."""

    def build_class_counts(
        class_col: str, actual: Column, predicted: Column, correct: Column
    ) -> Column:
        counts = (
            actual.alias("actual"),
            predicted.alias("predicted"),
            correct.alias("correct"),
        )
        return struct(col(class_col).alias("class"), *counts)

    count, zero = col("pairs"), lit(0)
    class_counts = array(
        build_class_counts("true_class", count, zero, _correct_pairs()),
        build_class_counts("predicted_class", zero, count, zero),
    )
    return (
        pairs_df.select(*groups, inline(class_counts))
        .groupBy(*groups, "class")
        .agg(*[F.sum(name).alias(name) for name in ("actual", "predicted", "correct")])
        .withColumn("class_precision", zeroifnull(try_divide("correct", "predicted")))
        .withColumn("class_recall", zeroifnull(try_divide("correct", "actual")))
        .withColumn("f1", expr("2 * correct / (actual + predicted)"))
    )


def choose_candidates(
    fold_scores_df: DataFrame, groups: Sequence[str], score_col: str
) -> DataFrame:
    """Average each candidate over its scored folds and flag the best in each group as ``chosen``.

    The highest mean is chosen. Means are compared to ``TIE_DECIMALS`` decimal places, and ties go
    to the lowest candidate.
    """
    mean_score = col(f"mean_{score_col}")
    rank_window = Window.partitionBy(*groups).orderBy(
        F.round(mean_score, TIE_DECIMALS).desc_nulls_last(), "candidate"
    )
    return (
        fold_scores_df.groupBy(*groups, "candidate")
        .agg(
            F.count(score_col).cast("int").alias("folds_used"),
            avg(score_col).alias(f"mean_{score_col}"),
        )
        .withColumn(
            "chosen", mean_score.isNotNull() & (row_number().over(rank_window) == 1)
        )
    )


def _correct_pairs() -> Column:
    return expr("if(true_class = predicted_class, pairs, 0)")


def _count_confusion_cells(pairs_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    by_cell = pairs_df.groupBy(*groups, "true_class", "predicted_class")
    return by_cell.agg(F.sum("pairs").alias("pairs"))
