"""Input table schemas and the batch and streaming readers that share them."""

from pyspark.sql import DataFrame, SparkSession

PATIENT_COLUMNS = """
    hemoglobin double, creatinine double, albumin double,
    barthel int, pfeiffer int, barthel_change int, pfeiffer_change int,
    dementia int, constipation int, deafness int, visual_impairment int,
    primary_diagnoses string, secondary_diagnoses string,
    primary_procedures string, secondary_procedures string, external_causes string
"""

SCHEMAS = {
    "mail_files": "file_name string, content string, mailbox string, modified_at timestamp",
    "label_lines": "line_no bigint, line string",
    "mail_arrivals": (
        "message_id bigint, mailbox string, sent_at timestamp, arrived_at timestamp, content string"
    ),
    "spam_models": "model_id bigint, intercept double, weights array<double>",
    "tuning_scores": (
        "sample_id bigint, run_id bigint, candidate int, fold int, margin double, label int"
    ),
    "stays": (
        "stay_id bigint, hospital_id bigint, discharged_at timestamp, stay_days int,"
        + PATIENT_COLUMNS
    ),
    "stay_file_lines": "file_name string, line_no bigint, line string, exported_at timestamp",
    "admissions": (
        "event_id bigint, stay_id bigint, hospital_id bigint,"
        "recorded_at timestamp, arrived_at timestamp," + PATIENT_COLUMNS
    ),
    "stay_forecasts": (
        "forecast_id bigint, stay_id bigint, forecaster string,"
        "predicted_class int, forecast_at timestamp"
    ),
    "code_vectors": "list_name string, code string, embedding array<float>",
    "stay_models": "model_id bigint, intercepts array<double>, weights array<array<double>>",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int",
}


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its declared schema."""
    return read_path(spark, f"{folder}/{table_name}.parquet", table_name)


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, with the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
