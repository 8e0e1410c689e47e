"""Validate, impute, bin, split and profile the stays."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hingeworks.plans import stay_profile, stay_records
from hingeworks.plans.stay_records import STAY_ENCODING
from hingeworks.queries import sql_parts
from hingeworks.queries.sql_parts import BIN_EDGES, FLAGS
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path


def validate_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Report values that would block training or be mistaken for missing values."""
    return stay_records.find_quality_issues(read_table(spark, folder, "stays"))


STAY_PROBLEMS_SQL = " UNION ALL ".join(
    f"""SELECT stay_id, '{column}' AS column_name, '{problem}' AS problem, {blocking} AS blocking
        FROM stays WHERE {column} {predicate}"""
    for columns, predicate, problem, blocking in [
        (["stay_days"], "IS NULL", "no_target", True),
        (FLAGS, "< 0", "negative_flag", True),
        (FLAGS, "= 100", "looks_missing", False),
        (BIN_EDGES, "< -999", "looks_missing", False),
    ]
    for column in columns
)


def fill_and_recode_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing measures and flags with sentinel values, and add the recoded albumin."""
    stays = read_table(spark, folder, "stays")
    filled_columns = STAY_ENCODING.filled()
    return stays.select(
        "stay_id",
        *[
            filled_columns[name].alias(name)
            for name in stays.columns
            if name in filled_columns
        ],
        *[
            value.alias(f"{name}_recoded")
            for name, value in STAY_ENCODING.recoded().items()
        ],
    )


FILLED_STAYS_SQL = f"""
SELECT *, if(albumin > 3.5, 1.0, albumin) AS albumin_recoded
FROM (SELECT stay_id, {", ".join(f"{sql_parts.filled(name)} AS {name}" for name in BIN_EDGES)},
             {", ".join(f"coalesce({name}, 100) AS {name}" for name in FLAGS)}
      FROM stays)
"""


def bin_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's length-of-stay class and the bin index of each measure."""
    stays = read_table(spark, folder, "stays")
    binned = replace(STAY_ENCODING, flags=()).categories()
    bin_columns = [
        binned[name].alias(f"{name}_bin") for name in stays.columns if name in binned
    ]
    return stays.select(
        "stay_id", stay_records.stay_class().alias("stay_class"), *bin_columns
    )


STAY_BINS_SQL = f"""
SELECT stay_id, {sql_parts.STAY_CLASS} AS stay_class,
       {", ".join(f"{sql_parts.measure_bin(name)} AS {name}_bin" for name in BIN_EDGES)}
FROM stays
"""


def class_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length-of-stay class distribution for each measure bin and flag value."""
    return stay_profile.class_distribution_by_feature(
        read_table(spark, folder, "stays")
    )


_CATEGORIES = f"""
    unnest({[*BIN_EDGES, *FLAGS]}) AS feature,
    unnest([{", ".join(map(sql_parts.measure_bin, BIN_EDGES))},
            {", ".join(f"coalesce({name}, 100)" for name in FLAGS)}]) AS category
"""

CLASS_SHARES_SQL = f"""
WITH cells AS (
    SELECT {_CATEGORIES}, {sql_parts.STAY_CLASS} AS stay_class
    FROM stays WHERE stay_days IS NOT NULL
)
SELECT feature, category, stay_class, count(*) AS stays,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, category) AS share
FROM cells GROUP BY feature, category, stay_class
"""


def stay_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-hospital drift of each flag and measure between training data and admissions."""
    stays, admissions = (
        read_table(spark, folder, name) for name in ("stays", "admissions")
    )
    return stay_profile.feature_drift(stays, admissions)


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT hospital_id, 1 AS stay, {_CATEGORIES} FROM {sql_parts.TRAINABLE_STAYS}
    UNION ALL SELECT hospital_id, 0, {_CATEGORIES} FROM (SELECT DISTINCT * FROM admissions)
),
counts AS (
    SELECT hospital_id, feature, category, sum(stay) AS s, sum(1 - stay) AS e
    FROM cells GROUP BY ALL
),
totals AS (
    SELECT *, sum(s) OVER hospital AS stays, sum(e) OVER hospital AS events,
           sum(s) OVER (PARTITION BY feature, category) AS anywhere
    FROM counts WINDOW hospital AS (PARTITION BY hospital_id, feature)
)
SELECT hospital_id, feature, stays::BIGINT AS stays, events::BIGINT AS events,
       sum(abs(e / events - s / nullif(stays, 0))) / 2 AS distance,
       sum(if(anywhere = 0, e, 0))::BIGINT AS unseen_events
FROM totals WHERE events > 0 GROUP BY hospital_id, feature, stays, events
"""


def approx_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the target and measures as alternatives to the fixed bin edges."""
    return stay_profile.quartile_edges(read_table(spark, folder, "stays"))


def split_stays_unseeded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an unseeded 70/30 train/test split and read back each stay's assignment."""
    output = output or new_scratch_path(spark, "stay-split")
    train, test = stay_records.split_stays(read_table(spark, folder, "stays"), output)
    return train.union(test).select("stay_id", "stay_days", "split")


def split_and_fold_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the size and class balance of the test set and the five validation folds."""
    output = output or new_scratch_path(spark, "stay-portions")
    return stay_records.assign_splits_and_folds(
        read_table(spark, folder, "stays"), output
    )
