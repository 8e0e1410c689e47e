"""Build one-hot encodings and full feature vectors for stays and admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from hingeworks.operators.encoding import OneHotLayout
from hingeworks.plans import admissions, stay_length, stay_records
from hingeworks.plans.stay_records import STAY_ENCODING
from hingeworks.queries import sql_parts
from hingeworks.queries.sql_parts import BIN_EDGES, FLAGS
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path


def onehot_measure_bins(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each binned measure, encoding the highest bin as all zeros."""
    stays = read_table(spark, folder, "stays")
    blocks = OneHotLayout.of_measures(STAY_ENCODING).arrays()
    arrays = [
        blocks[name].alias(f"{name}_onehot") for name in stays.columns if name in blocks
    ]
    return stays.select("stay_id", *arrays)


MEASURE_ONE_HOTS_SQL = "SELECT stay_id, {} FROM stays".format(
    ", ".join(
        f"{sql_parts.one_hot(sql_parts.measure_bin(name), len(edges))} AS {name}_onehot"
        for name, edges in BIN_EDGES.items()
    )
)


def onehot_flags(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the fitted one-hot width and active index for each stay and flag.

    Stays with a negative flag are quarantined.
    """
    output = output or new_scratch_path(spark, "flag-encoding")
    stays = stay_records.filter_encodable(read_table(spark, folder, "stays"), output)
    layout = OneHotLayout.fit(stays, STAY_ENCODING)
    slots = layout.flag_slots()
    flag_structs = [
        struct(
            lit(name).alias("flag"),
            lit(width).alias("width"),
            slots[name].alias("slot"),
        )
        for name, width in zip(STAY_ENCODING.flags, layout.flag_widths)
    ]
    return stays.select("stay_id", inline(array(*flag_structs)))


FLAG_SLOTS_SQL = f"""
SELECT stay_id, flag, max(value) OVER (PARTITION BY flag) AS width, nullif(value, width) AS slot
FROM (SELECT stay_id, unnest({list(FLAGS)}) AS flag,
             unnest([{", ".join(f"coalesce({name}, 100)" for name in FLAGS)}]) AS value
      FROM stays WHERE {sql_parts.NO_NEGATIVE_FLAG})
"""


def encode_stays_compact(
    spark: SparkSession,
    folder: str,
    layout: OneHotLayout = stay_records.build_compact_layout(),
) -> DataFrame:
    """Return each stay's active indices under ``layout`` (default: the fixed 30-slot layout)."""
    return read_table(spark, folder, "stays").select(
        "stay_id", layout.ones().alias("ones")
    )


COMPACT_ACTIVE_INDICES_SQL = f"""
SELECT stay_id, {sql_parts.ones("slots")} AS ones
FROM (SELECT stay_id, {sql_parts.one_hot_slots("2", recode=False)} AS slots FROM stays)
"""


def encode_admissions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """One-hot encode new admissions using the layout fitted on completed stays.

    Admissions with values outside the fitted range are rejected.
    """
    stays = stay_records.filter_trainable(read_table(spark, folder, "stays"))
    return admissions.encode_events(
        read_table(spark, folder, "admissions"),
        OneHotLayout.fit(stays, STAY_ENCODING),
        output or new_scratch_path(spark, "admission-encoding"),
    )


ADMISSION_ACTIVE_INDICES_SQL = f"""
SELECT event_id,
       {" AND ".join(f"coalesce({flag}, 100) BETWEEN 0 AND {flag}_width" for flag in FLAGS)}
           AS accepted,
       len(slots)::INT AS size, CASE WHEN accepted THEN {sql_parts.ones("slots")} END AS ones
FROM {sql_parts.with_fitted_slots("(SELECT DISTINCT * FROM admissions)")}
"""


def assemble_stay_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each trainable stay's class and full feature vector, using stored code embeddings."""
    output = output or new_scratch_path(spark, "stay-assembly")
    stays = stay_records.filter_trainable(read_table(spark, folder, "stays"), output)
    encoder = stay_length.fit_encoder_with_vectors(
        stays, read_table(spark, folder, "code_vectors")
    )
    return encoder.with_features(stays, ["stay_id"]).select(
        "stay_id",
        col("label").alias("stay_class"),
        lit(encoder.size).alias("size"),
        "features",
    )


STAY_FEATURES_SQL = f"""
WITH {sql_parts.embedded_lists(sql_parts.TRAINABLE_STAYS, "stay_id")}
SELECT stay_id, {sql_parts.STAY_CLASS} AS stay_class, len(slots || means)::INT AS size,
       slots || means AS features
FROM {sql_parts.with_fitted_slots(sql_parts.TRAINABLE_STAYS)} JOIN embedded USING (stay_id)
"""


def stay_feature_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train code embeddings on the ingested records, then write and return their feature table."""
    output = output or new_scratch_path(spark, "stay-features")
    return stay_length.build_feature_table(
        read_table(spark, folder, "stay_file_lines"), output
    )
