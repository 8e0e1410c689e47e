"""Streaming jobs for the hospital admission and discharge feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr
from pyspark.sql.streaming import DataStreamWriter

from hingeworks.concurrency import run_concurrently
from hingeworks.functions.dates import utc_month
from hingeworks.operators import metrics
from hingeworks.operators.joins import filter_by_keys
from hingeworks.operators.rows import get_latest_per_key
from hingeworks.plans.admissions import rejected_events
from hingeworks.plans.forecasts import count_forecasts, join_with_stays
from hingeworks.plans.stay_length import StayModel
from hingeworks.storage.scratch import stage
from hingeworks.storage.tables import KeyedTable
from hingeworks.streaming.job import StreamingJob

# A stay's latest event is the one with the greatest values in these columns, compared in order.
_RECENCY_COLUMNS = ["recorded_at", "event_id"]


class LatestPredictionsJob(StreamingJob):
    """Upserts a length-of-stay prediction into ``predictions`` from each stay's latest record.

    Events with a flag missing from the model's feature layout are written to ``rejected_events``
    and do not affect the predictions.
    """

    def __init__(self, admissions: DataFrame, model: StayModel, output: str):
        super().__init__(admissions.sparkSession, output)
        self.admissions = admissions
        self.model = model

    def writers(self) -> dict[str, DataStreamWriter]:
        predictions_table = self._predictions()
        rejected_table = self._rejected()
        layout = self.model.encoder.layout
        all_flags_known = layout.unforeseen_flag().isNull()

        def predict(events_df: DataFrame) -> DataFrame:
            latest_df = get_latest_per_key(
                events_df.filter(all_flags_known), ["stay_id"], _RECENCY_COLUMNS
            )
            margin = array_max("margins").alias("margin")
            return self.model.predict(latest_df, ["stay_id"]).select(
                "stay_id",
                "event_id",
                "hospital_id",
                "predicted_class",
                margin,
                "recorded_at",
            )

        def process_batch(events_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.spark,
                [
                    lambda: rejected_table.upsert(
                        rejected_events(events_df, layout), batch_id
                    ),
                    lambda: predictions_table.upsert(predict(events_df), batch_id),
                ],
            )

        return {"predictions": self.admissions.writeStream.foreachBatch(process_batch)}

    def result(self) -> DataFrame:
        return self._predictions().read().drop("recorded_at")

    def rejected(self) -> DataFrame:
        return self._rejected().read()

    def _predictions(self) -> KeyedTable:
        return self.keyed_table("predictions", ["stay_id"], _RECENCY_COLUMNS)

    def _rejected(self) -> KeyedTable:
        return self.keyed_table("rejected_events", ["event_id"], ["arrived_at"])


class MonthlyForecastErrorJob(StreamingJob):
    """Maintains each forecaster's error rate per UTC discharge month in ``monthly_error``.

    Late-arriving stays always count towards their discharge month. No watermark is needed, since
    each batch only increments one stored row per forecaster and month. Forecasts are read once at
    job startup and staged sorted by ``stay_id``; each batch reads only the forecasts for its stays.
    """

    def __init__(self, stays: DataFrame, forecasts: DataFrame, output: str):
        super().__init__(stays.sparkSession, output)
        self.stays = stays
        self.forecasts = forecasts

    def writers(self) -> dict[str, DataStreamWriter]:
        forecast_counts_df = stage(
            count_forecasts(self.forecasts).orderBy("stay_id"), "forecast-counts"
        )
        error_table = self._monthly_error()
        group_cols = ["forecaster", "discharge_month"]

        def process_batch(stays_df: DataFrame, batch_id: int) -> None:
            matched_df = filter_by_keys(
                forecast_counts_df, stays_df.select("stay_id"), ["forecaster"]
            )
            joined_df = join_with_stays(matched_df, stays_df, keep=["discharge_month"])
            counts_df = metrics.accuracy(joined_df, group_cols).selectExpr(
                *group_cols,
                "pairs AS forecasts",
                "pairs - correct AS wrong",
                f"{batch_id}L AS batch",
            )
            if error_table.versions:
                previous_totals_df = get_latest_per_key(
                    error_table.read_unmerged(), group_cols, ["batch"]
                )
                counts_df = counts_df.unionByName(previous_totals_df.drop("error"))
            sum_exprs = [F.sum(name).alias(name) for name in ("forecasts", "wrong")]
            error_rate = expr("sum(wrong) / sum(forecasts) AS error")
            totals_df = counts_df.groupBy(*group_cols).agg(
                *sum_exprs, error_rate, F.max("batch").alias("batch")
            )
            error_table.upsert(totals_df.filter(col("batch") == batch_id), batch_id)

        discharge_month = utc_month(col("discharged_at")).alias("discharge_month")
        discharged_df = self.stays.filter("discharged_at IS NOT NULL")
        projected_df = discharged_df.select("stay_id", "stay_days", discharge_month)
        return {"monthly_error": projected_df.writeStream.foreachBatch(process_batch)}

    def result(self) -> DataFrame:
        return self._monthly_error().read().drop("batch")

    def _monthly_error(self) -> KeyedTable:
        return self.keyed_table(
            "monthly_error", ["forecaster", "discharge_month"], ["batch"]
        )
