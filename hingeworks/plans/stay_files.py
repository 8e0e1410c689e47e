"""Read incoming patient files and upsert their records into the stays table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, every, inline, lit, max_by, struct, when

from hingeworks.concurrency import run_concurrently
from hingeworks.functions.categories import quoted
from hingeworks.operators.joins import filter_by_keys
from hingeworks.operators.rows import checksum
from hingeworks.sources.delimited import (
    DelimitedFormat,
    ParsedLines,
    infer_schema,
    parse_files,
    parse_lines,
)
from hingeworks.sources.lines import read_lines
from hingeworks.sources.tables import PATIENT_COLUMNS
from hingeworks.storage.tables import KeyedTable, store

# Patient file format: header row, ';' delimiter, NA for null, and quoted code lists.
STAY_FILE_FORMAT = DelimitedFormat(
    f"stay_id bigint, hospital_id bigint, stay_days int, {PATIENT_COLUMNS}"
)

# Record provenance. These columns are compared in order to select the latest record for a stay.
_PROVENANCE_COLUMNS = ["exported_at", "file_name", "line_no"]


def parse_stay_records(
    lines: DataFrame, output: str, layout: DelimitedFormat = STAY_FILE_FORMAT
) -> DataFrame:
    """Parse ``lines`` into typed records and quarantine malformed lines under ``output``."""
    return _quarantine_rejected_lines(parse_lines(lines, layout), output)


def read_stay_files(
    spark: SparkSession,
    path: str,
    output: str,
    layout: DelimitedFormat = STAY_FILE_FORMAT,
) -> DataFrame:
    """Read a file or directory of files and parse it as in ``parse_stay_records``."""
    return _quarantine_rejected_lines(
        parse_files(spark, path, layout, "patient files"), output
    )


def read_with_inferred_schema(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Like ``read_stay_files``, but infer column names from headers and types from values."""
    lines = read_lines(spark, path, "patient files")
    return parse_stay_records(lines, output, infer_schema(lines, STAY_FILE_FORMAT))


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column, with the column's data type and its value in
    ``integer_value``, ``double_value`` or ``text_value``, depending on that type."""
    value_columns = {
        "bigint": "integer_value",
        "double": "double_value",
        "string": "text_value",
    }

    def build_cell_struct(name: str, dtype: str) -> Column:
        widened_type = "bigint" if dtype == "int" else dtype
        values = [
            (records[quoted(name)] if value_type == widened_type else lit(None))
            .cast(value_type)
            .alias(value_col)
            for value_type, value_col in value_columns.items()
        ]
        metadata_cols = lit(name).alias("column_name"), lit(dtype).alias(
            "inferred_type"
        )
        return struct(*metadata_cols, *values)

    cells = [
        build_cell_struct(*column)
        for column in records.drop("file_name", "line_no").dtypes
    ]
    return records.select("file_name", "line_no", inline(array(*cells)))


def upsert_stays(stays: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Upsert incoming records by ``stay_id`` into the ``stays`` table under ``output``.

    The first run initializes the table from ``stays``. If ``stays`` changes in a later run, its
    rows are merged too, but never overwrite records from files. Each row tracks its source line,
    so the upsert is idempotent and independent of file order and batching.

    A merge shuffles and writes only the affected stays. Readers see the previous snapshot until
    it completes.
    """
    spark = stays.sparkSession
    table = KeyedTable(
        spark, f"{output}/stays", ["stay_id"], ["run"], sort_by="stay_id"
    )
    parsed = parse_lines(lines, STAY_FILE_FORMAT, required=["stay_id"])
    null_provenance = [
        lit(None).cast(lines.schema[name].dataType).alias(name)
        for name in _PROVENANCE_COLUMNS
    ]
    base_df = stays.select(
        *STAY_FILE_FORMAT.types, lit("kept").alias("origin"), *null_provenance
    )

    def initialize_table() -> str:
        base_checksum = checksum(stays.select(*STAY_FILE_FORMAT.types))
        table.upsert(base_df.withColumn("run", lit(0)), 0, stays=base_checksum)
        return base_checksum

    quarantine = partial(store, parsed.rejected, f"{output}/rejected_lines")
    base_checksum, _ = run_concurrently(spark, [initialize_table, quarantine])
    incoming_df = parsed.records.withColumn("origin", lit("inserted")).select(
        *base_df.columns
    )
    if base_checksum != table.properties()["stays"]:
        incoming_df = incoming_df.union(base_df)
    run_id = table.versions[-1] + 1
    existing_df = filter_by_keys(
        table.read_unmerged(), incoming_df.select("stay_id"), ["run"]
    )
    versions = incoming_df.withColumn("run", lit(run_id)).unionByName(existing_df)
    table.upsert(
        _merge_versions(versions).withColumn("run", lit(run_id)),
        run_id,
        stays=base_checksum,
    )
    return table.read().drop(*_PROVENANCE_COLUMNS, "run")


def _quarantine_rejected_lines(parsed: ParsedLines, output: str) -> DataFrame:
    store(parsed.rejected, f"{output}/rejected_lines")
    return parsed.records


def _merge_versions(versions: DataFrame) -> DataFrame:
    value_columns = [
        name for name in versions.columns if name not in ("stay_id", "origin")
    ]
    merged_df = versions.groupBy("stay_id").agg(
        max_by(struct(*value_columns), struct(*_PROVENANCE_COLUMNS, "run")).alias(
            "newest"
        ),
        every(col("origin") == "inserted").alias("only_delivered"),
    )
    origin = (
        when(col("only_delivered"), "inserted")
        .when(col("newest.file_name").isNull(), "kept")
        .otherwise("updated")
    )
    return merged_df.select("stay_id", "newest.*", origin.alias("origin")).select(
        *versions.columns
    )
