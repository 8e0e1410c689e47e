"""Infer the schema of incoming patient files and upsert them into the stays table."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.plans.stay_files import STAY_FILE_FORMAT, upsert_stays
from hingeworks.queries import sql_parts
from hingeworks.sources.delimited import infer_types
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path

_VALUE_COLUMNS = ", ".join(sql_parts.FILE_COLUMNS)


def infer_stay_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from its values."""
    return infer_types(read_table(spark, folder, "stay_file_lines"), STAY_FILE_FORMAT)


INFERRED_TYPES_SQL = f"""
WITH {sql_parts.FILE_FIELDS},
cells AS (
    SELECT file_name, unnest({list(sql_parts.FILE_COLUMNS)}) AS column_name,
           nullif(nullif(trim(unnest(fields), '"'), ''), 'NA') AS cell
    FROM (SELECT file_name, fields FROM file_fields
          UNION ALL SELECT DISTINCT file_name, []::VARCHAR[] FROM stay_file_lines)
),
judged AS (
    SELECT *, regexp_full_match(cell, {sql_parts.INTEGER_PATTERN}) AS whole,
           regexp_full_match(cell, {sql_parts.DECIMAL_PATTERN}) AS number
    FROM cells
)
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(whole) AND count(TRY_CAST(cell AS INT)) = count(cell) THEN 'int'
            WHEN bool_and(whole) AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(number) THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS filled
FROM judged GROUP BY file_name, column_name
"""


def merge_stay_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the ingested records into the stays and return the result with each row's origin."""
    lines = read_table(spark, folder, "stay_file_lines")
    output = output or new_scratch_path(spark, "merged-stays")
    return upsert_stays(read_table(spark, folder, "stays"), lines, output)


MERGED_STAYS_SQL = f"""
WITH {sql_parts.file_records()},
winners AS (
    SELECT * FROM records WHERE stay_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stay_id ORDER BY exported_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT {_VALUE_COLUMNS}, if(stay_id IN (SELECT stay_id FROM stays), 'updated', 'inserted') AS origin
FROM winners
UNION ALL
SELECT {_VALUE_COLUMNS}, 'kept' FROM stays ANTI JOIN winners USING (stay_id)
"""
