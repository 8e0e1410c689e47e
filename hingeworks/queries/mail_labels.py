"""Labelling and train/test splitting for the training mail."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.functions import sampling
from hingeworks.plans import mail_labels, spam
from hingeworks.queries import sql_parts
from hingeworks.queries.inputs import read_mail_tables, read_labelled_mail
from hingeworks.sources.tables import read_table


def attach_labels(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return each mail file's ID and label. If ``strict``, an unlabelled ID raises an error."""
    labelled_df = mail_labels.attach_labels(*read_mail_tables(spark, folder), strict)
    return labelled_df.select("file_name", "mail_id", "status", "label")


FILE_LABELS_SQL = f"""
WITH {sql_parts.LABELLED_FILES}
SELECT file_name, mail_id,
       CASE WHEN mail_id IS NULL THEN 'default' WHEN label IS NULL THEN 'missing'
            ELSE 'labelled' END AS status,
       label
FROM labelled_files
"""


def audit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report IDs with no label, no file, multiple files, or conflicting or non-binary labels."""
    return mail_labels.audit_labels(*read_mail_tables(spark, folder))


LABEL_PROBLEMS_SQL = f"""
WITH {sql_parts.LABELLED_FILES},
files AS (SELECT mail_id, count(*) AS n FROM file_ids WHERE mail_id IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT mail_id, count(*) AS n, count(DISTINCT label) AS kinds FROM valid_lines GROUP BY ALL
),
findings AS (
    SELECT mail_id,
           unnest([if(lines.n IS NULL, 'no_label', NULL), if(files.n IS NULL, 'no_file', NULL),
                   if(files.n > 1, 'several_files', NULL), if(kinds > 1, 'conflict', NULL),
                   if(label NOT IN (0, 1), 'not_binary', NULL)]) AS problem,
           coalesce(files.n, 0) AS file_count, coalesce(lines.n, 0) AS line_count
    FROM lines JOIN winning_lines USING (mail_id) FULL JOIN files USING (mail_id)
)
SELECT * FROM findings WHERE problem IS NOT NULL
"""


def split_mail_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mail file's assignment in the 70/30 train/test split shared by all mail jobs."""
    split = sampling.assign_split(["file_name"], sampling.DEFAULT_SEED)
    return read_table(spark, folder, "mail_files").select(
        "file_name", split.alias("split")
    )


def preview_mail_split(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first 20 valid mail files per split, truncating values to 20 characters."""
    return spam.preview_splits(read_labelled_mail(spark, folder))
