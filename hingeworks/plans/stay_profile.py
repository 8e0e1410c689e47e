"""Data profiling reports for validating bin edges, flags and code embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from hingeworks.operators.embeddings import CodeVectors, unpivot_code_lists
from hingeworks.operators.encoding import EncodingConfig
from hingeworks.operators.rows import limit_sketch_partitions
from hingeworks.plans.stay_records import STAY_ENCODING, stay_class, filter_trainable

# The relative rank error of each quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def class_distribution_by_feature(
    stays: DataFrame, encoding: EncodingConfig = STAY_ENCODING
) -> DataFrame:
    """Compute the class distribution per flag value and numeric bin, including missing values."""
    categories = encoding.categories()
    category_total = F.sum("stays").over(Window.partitionBy("feature", "category"))
    return (
        stays.filter("stay_days IS NOT NULL")
        .withColumns({"stay_class": stay_class(), **categories})
        .unpivot("stay_class", list(categories), "feature", "category")
        .groupBy("feature", "category", "stay_class")
        .agg(count("*").alias("stays"))
        .withColumn("share", col("stays") / category_total)
    )


def feature_drift(
    stays: DataFrame, admissions: DataFrame, encoding: EncodingConfig = STAY_ENCODING
) -> DataFrame:
    """Measure drift between training stays and admissions per admitting hospital and feature.

    ``distance`` is the total variation distance between the two category distributions, or null
    for a hospital without stays. ``unseen_events`` counts events in categories absent from all
    training stays. Both tables are pre-aggregated, so the window functions process only one row
    per hospital and category.
    """
    categories = encoding.categories()
    input_cols = "hospital_id", *categories
    events = admissions.select("event_id", *input_cols).distinct()
    combined_df = events.unionByName(
        filter_trainable(stays, None, encoding).select(*input_cols), True
    )
    counts = (
        combined_df.withColumns({"is_stay": isnull("event_id"), **categories})
        .unpivot(["hospital_id", "is_stay"], list(categories), "feature", "category")
        .groupBy("hospital_id", "feature", "category")
        .agg(
            expr("count_if(is_stay) AS stays"), expr("count_if(NOT is_stay) AS events")
        )
    )
    category_total = F.sum("stays").over(Window.partitionBy("feature", "category"))
    hospital_window = Window.partitionBy("hospital_id", "feature")
    train_share, event_share = (
        try_divide(c, F.sum(c).over(hospital_window)) for c in ("stays", "events")
    )
    return (
        counts.withColumn(
            "unseen", when(category_total == 0, col("events")).otherwise(0)
        )
        .withColumn("gap", F.abs(event_share - train_share) / 2)
        .groupBy("hospital_id", "feature")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("events").alias("events"),
            F.sum("gap").alias("distance"),
            F.sum("unseen").alias("unseen_events"),
        )
        .filter("events > 0")
    )


def quartile_edges(
    stays: DataFrame, encoding: EncodingConfig = STAY_ENCODING
) -> DataFrame:
    """Compute approximate quartiles of the target and every numeric feature in a single scan.

    Values that the encoding treats as missing are excluded.
    """
    min_edge = min(edge for measure in encoding.measures for edge in measure.edges)
    summaries = []
    for name in ("stay_days", *(measure.name for measure in encoding.measures)):
        value = col(name).cast("double")
        valid_value = when(~isnan(value) & (value >= min_edge), value)
        edges = percentile_approx(valid_value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        summaries.append(struct(lit(name), count(valid_value), edges))
    return (
        limit_sketch_partitions(stays)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries").alias("column_name", "value_count", "edges"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "column_name",
            "quartile",
            "value_count",
            expr("edges[quartile - 1] AS edge"),
        )
    )


def code_coverage(
    admissions: DataFrame,
    vectors: CodeVectors,
    list_cols: Sequence[str] = STAY_ENCODING.lists,
) -> DataFrame:
    """Count out-of-vocabulary admission codes per hospital and code list."""
    event_key = ["hospital_id", "event_id"]
    events = admissions.select(*event_key, *list_cols).distinct()
    codes = unpivot_code_lists(events, list_cols, event_key).select(
        *event_key, "list_name", explode_outer("codes").alias("code")
    )
    flagged_df = vectors.mark_known(codes, ["event_id"])
    flagged_df = flagged_df.withColumn("unknown_code", when(~col("known"), col("code")))

    # Grouping sets compute the counts per event and per distinct unknown code in one aggregation.
    group_cols = ["hospital_id", "list_name"]
    counts = flagged_df.groupingSets(
        [[*group_cols, "event_id"], [*group_cols, "unknown_code"]],
        *group_cols,
        "event_id",
        "unknown_code"
    ).agg(count("code").alias("codes"), count_if("known").alias("known_codes"))
    return counts.groupBy(*group_cols).agg(
        count("event_id").alias("events"),
        expr("sum(codes) FILTER (WHERE event_id IS NULL) AS code_count"),
        expr(
            "sum(codes - known_codes) FILTER (WHERE event_id IS NULL) AS unknown_count"
        ),
        count("unknown_code").alias("distinct_unknown"),
        expr(
            "count(event_id) FILTER (WHERE codes > 0 AND known_codes = 0) AS blind_events"
        ),
    )
