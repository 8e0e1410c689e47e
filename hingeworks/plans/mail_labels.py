"""Join mail files to their labels from a label file.

A file's id is embedded in its path, e.g. ``box1/TRAIN_417.eml``. The label file has headerless
``id,label`` lines; later lines override earlier ones. Ids are strings, so ``007`` is not ``7``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from hingeworks.concurrency import run_concurrently
from hingeworks.operators.joins import lookup_join, stage_lookup
from hingeworks.sources.delimited import ParsedLines
from hingeworks.sources.lines import read_lines
from hingeworks.storage.tables import store

# The id is the digit sequence after the last marker. Paths without a marker get the default label.
ID_MARKER = "TRAIN_"
DEFAULT_LABEL = 0


def mail_id(path: Column) -> Column:
    """Extract the id from a path: null if the marker is absent, empty if no digits follow it."""
    after_marker = substring_index(path, ID_MARKER, -1)
    return when(path.contains(ID_MARKER), regexp_extract(after_marker, r"\A[0-9]*", 0))


def parse_label_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse ``(mail_id, label, line_no)``, rejecting lines whose label is not a 32-bit integer."""
    label = regexp_extract("line", r"\A[^,]*+,([+-]?[0-9]++)(?:,|\z)", 1).try_cast(
        "int"
    )
    first_field = substring_index("line", ",", 1)
    return ParsedLines(
        records=lines_df.filter(label.isNotNull()).select(
            first_field.alias("mail_id"), label.alias("label"), "line_no"
        ),
        rejected=lines_df.filter(label.isNull()).withColumn(
            "reason", lit("no integer label")
        ),
    )


def latest_labels(labels_df: DataFrame) -> DataFrame:
    """Return the ``label`` and ``line_no`` of the last line for each ``mail_id``."""
    return labels_df.groupBy("mail_id").agg(
        max_by("label", "line_no").alias("label"), F.max("line_no").alias("line_no")
    )


def stage_labels(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the ``(mail_id, label)`` lookup for reuse in joins; return it and its size in bytes."""
    return stage_lookup(
        latest_labels(parse_label_lines(lines_df).records).drop("line_no"), "labels"
    )


def read_label_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read ``(mail_id, label)`` from a file of any size, writing invalid lines to ``output``."""
    parsed = parse_label_lines(read_lines(spark, path, "label file"))
    store(parsed.rejected, f"{output}/rejected_label_lines")
    return latest_labels(parsed.records).drop("line_no")


def join_labels(
    files_df: DataFrame, labels_df: DataFrame, lookup_bytes: int | None = None
) -> DataFrame:
    """Add ``mail_id``, ``status`` and the columns of ``labels_df``, which must be unique by id.

    ``status`` is ``labelled``, ``missing`` (id has no label) or ``default`` (path has no id).
    """
    with_id_df = files_df.withColumn("mail_id", mail_id(col("file_name")))
    no_id = col("mail_id").isNull()
    status = (
        when(no_id, "default")
        .when(col("label").isNull(), "missing")
        .otherwise("labelled")
    )
    joined_df = lookup_join(
        with_id_df, labels_df, ["mail_id"], ["file_name"], "left", lookup_bytes
    )
    return joined_df.withColumns(
        {"status": status, "label": when(no_id, DEFAULT_LABEL).otherwise(col("label"))}
    )


def attach_labels(
    files_df: DataFrame, lines_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``mail_id``, ``status`` and ``label``. If ``strict``, raise on missing labels."""
    labelled_df = join_labels(files_df, *stage_labels(lines_df))
    if strict:
        missing_df = labelled_df.filter("status = 'missing'")
        count, example = missing_df.agg(
            F.count("*"), F.min(struct("file_name", "mail_id"))
        ).first()
        if count:
            raise ValueError(
                f"{count} mail files have an id without a label,"
                f" such as {example.file_name} with id {example.mail_id!r}"
            )
    return labelled_df


def filter_usable_mail(
    files_df: DataFrame, lines_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Return files labelled 0 or 1. Write rejected files and label lines to ``output``, if set."""
    labelled_df = attach_labels(files_df, lines_df)
    if output:
        reason = when(col("label").isNull(), "no label").otherwise(
            "label is not 0 or 1"
        )
        rejected_df = labelled_df.filter("label IS NULL OR label NOT IN (0, 1)").select(
            "file_name", "mail_id", "label", reason.alias("reason")
        )
        run_concurrently(
            files_df.sparkSession,
            [
                lambda: store(
                    parse_label_lines(lines_df).rejected,
                    f"{output}/rejected_label_lines",
                ),
                lambda: store(rejected_df, f"{output}/rejected_files"),
            ],
        )
    return labelled_df.filter("label IN (0, 1)").select(*files_df.columns, "label")


def audit_labels(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return one row per id and data quality issue that would drop or mislabel training mail."""
    file_ids_df = files_df.select(mail_id(col("file_name")).alias("mail_id")).dropna()
    combined_df = file_ids_df.unionByName(
        parse_label_lines(lines_df).records, allowMissingColumns=True
    )
    id_stats_df = combined_df.groupBy("mail_id").agg(
        count_if(isnull("line_no")).alias("file_count"),
        F.count("line_no").alias("line_count"),
        (F.min("label") != F.max("label")).alias("contradicted"),
        max_by("label", "line_no").alias("label"),
    )
    checks = {
        "no_label": "line_count = 0",
        "no_file": "file_count = 0",
        "several_files": "file_count > 1",
        "conflict": "contradicted",
        "not_binary": "label NOT IN (0, 1)",
    }
    violations = array(
        *[when(expr(condition), name) for name, condition in checks.items()]
    )
    problem = explode(array_compact(violations)).alias("problem")
    return id_stats_df.select("mail_id", problem, "file_count", "line_count")
