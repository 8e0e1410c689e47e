"""Compare planners' length-of-stay forecasts with actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from hingeworks.plans.stay_records import stay_class


def count_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Count distinct forecasts per stay, forecaster and predicted class, as ``pairs``.

    Pre-aggregating limits join skew from stays that were forecast many times.
    """
    group_cols = ["stay_id", "forecaster", "predicted_class"]
    valid_df = forecasts_df.dropna(subset=["stay_id", "predicted_class"])
    return valid_df.groupBy(*group_cols).agg(
        count_distinct("forecast_id").alias("pairs")
    )


def join_with_stays(
    counts_df: DataFrame, stays_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join forecast counts to each completed stay's ``true_class``, for ``operators.metrics``."""
    completed_df = stays_df.filter("stay_days IS NOT NULL")
    actuals_df = completed_df.select("stay_id", *keep, stay_class().alias("true_class"))
    return actuals_df.join(counts_df, "stay_id")
