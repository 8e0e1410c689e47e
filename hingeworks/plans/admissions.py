"""Apply fitted encoders and models to admission events for patients still in hospital.

The feed may deliver an event more than once, as exact duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from hingeworks.operators.encoding import OneHotLayout
from hingeworks.plans.stay_length import StayModel
from hingeworks.storage.tables import store


def rejected_events(admissions_df: DataFrame, layout: OneHotLayout) -> DataFrame:
    """Return deduplicated events that ``layout`` cannot encode, with the offending ``flag``."""
    flagged_df = admissions_df.withColumn("flag", layout.unforeseen_flag())
    return flagged_df.filter("flag IS NOT NULL").distinct()


def encode_events(
    admissions_df: DataFrame, layout: OneHotLayout, output: str
) -> DataFrame:
    """One-hot encode each event. Rejected events get null indices and are written to ``output``."""
    store(rejected_events(admissions_df, layout), f"{output}/rejected_events")
    is_accepted = layout.unforeseen_flag().isNull()
    events_df = admissions_df.select("event_id", *layout.widths).distinct()
    return events_df.select(
        "event_id",
        is_accepted.alias("accepted"),
        lit(layout.size).alias("size"),
        when(is_accepted, layout.ones()).alias("ones"),
    )


def score_events(admissions_df: DataFrame, model: StayModel) -> DataFrame:
    """Return ``accepted``, ``margins`` and ``predicted_class`` for each ``event_id``."""
    input_cols = (
        "event_id",
        "stay_id",
        *model.encoder.layout.widths,
        *model.encoder.lists,
    )
    scored_df = model.predict_foreseen(
        admissions_df.select(*input_cols).distinct(), ["event_id"]
    )
    return scored_df.select(
        "event_id", "stay_id", "accepted", "margins", "predicted_class"
    )


def explain_events(admissions_df: DataFrame, model: StayModel) -> DataFrame:
    """Return the prediction contribution of each flag, measure and code list per accepted event."""
    layout = model.encoder.layout
    accepted_df = admissions_df.filter(layout.unforeseen_flag().isNull())
    events_df = accepted_df.select(
        "event_id", *layout.widths, *model.encoder.lists
    ).distinct()
    return model.explain(events_df, ["event_id"]).select(
        "event_id",
        "block",
        "predicted_class",
        "contribution",
        "top_code",
        "top_contribution",
    )


def score_with_published_model(
    admissions_df: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score with the latest model at ``model_path`` and write predictions and rejected events."""
    model = StayModel.load(admissions_df.sparkSession, model_path)
    store(
        rejected_events(admissions_df, model.encoder.layout),
        f"{output}/rejected_events",
    )
    return store(score_events(admissions_df, model), f"{output}/predictions")
