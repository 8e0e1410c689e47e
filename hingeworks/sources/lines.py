"""Read text files into a DataFrame of numbered lines."""

import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from hingeworks.operators.joins import lookup_join, stage_lookup
from hingeworks.operators.rows import create_report_df
from hingeworks.storage import filesystem
from hingeworks.storage.scratch import stage

# Checksum, marker, metadata and temporary files created by file systems and writers.
SIDECAR_FILE_PATTERN = re.compile(
    r"\..*\.crc|\.DS_Store|_SUCCESS|_(common_)?metadata|.*\._COPYING_"
)

_SPLIT_KEY = ["file_name", "_split_start"]
_SCAN_SCHEMA = "file_name string, _split_start bigint, _position bigint, line string"
_LINES_PER_BATCH = 10_000


def read_lines(
    spark: SparkSession, path: str, description: str = "text input"
) -> DataFrame:
    """Read a file or directory as ``(file_name, line_no, line)``, with 1-based line numbers."""
    return stage_with_line_numbers(scan_lines(spark, path, description), "lines")


def scan_lines(
    spark: SparkSession, path: str, description: str = "text input"
) -> DataFrame:
    """Return ``file_name``, ``line`` and the position columns used by ``stage_with_line_numbers``.

    Files are read in parallel splits. Spark's reader skips names that start with ``_`` or ``.``,
    so tasks stream those files directly, unless they match ``SIDECAR_FILE_PATTERN``.
    """
    filesystem.require_exists(spark, path, description)
    scanned_df = spark.read.text(path).select(
        _decode_file_name(substring_index("_metadata.file_path", "/", -1)).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_position"),
        make_valid_utf8("value").alias("line"),
    )
    hidden_files = filesystem.list_hidden_files(spark, path)
    hidden_files = [
        (name, uri)
        for name, uri in hidden_files.items()
        if not SIDECAR_FILE_PATTERN.fullmatch(name)
    ]
    if not hidden_files:
        return scanned_df
    files_df = create_report_df(spark, hidden_files, "file_name string, uri string")
    files_df = files_df.repartition(
        min(len(hidden_files), spark.sparkContext.defaultParallelism), "uri"
    )
    return scanned_df.union(files_df.mapInArrow(_stream_lines, _SCAN_SCHEMA))


def first_lines(scanned_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line)`` for the first line of each scanned file."""
    first_splits = scanned_df.filter("_split_start = 0").groupBy("file_name")
    return first_splits.agg(min_by("line", "_position").alias("line"))


def stage_with_line_numbers(scanned_df: DataFrame, purpose: str) -> DataFrame:
    """Stage one row per scanned line and replace the position columns with ``line_no``.

    Lines are not sorted: a line number is the position within the split plus the line count of the
    file's earlier splits. Rows are staged first because split boundaries depend on the number of
    available cores and may differ between scans.
    """
    staged_df = stage(scanned_df, purpose)
    splits_df = staged_df.groupBy(*_SPLIT_KEY).agg(
        F.min("_position").alias("first"), count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("_split_start")
    )
    offset = cumulative_count - col("n") - col("first") + 1
    offsets_df, size_bytes = stage_lookup(
        splits_df.select(*_SPLIT_KEY, offset.alias("_shift")), "line-shifts"
    )
    return lookup_join(
        staged_df, offsets_df, _SPLIT_KEY, ["_position"], "inner", size_bytes
    ).selectExpr(
        "file_name",
        "_position + _shift AS line_no",
        "* EXCEPT (file_name, _split_start, _position, _shift)",
    )


def _stream_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, uri in (row.values() for batch in batches for row in batch.to_pylist()):
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            arrow_fs.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            rows = (
                {
                    "file_name": name,
                    "_split_start": 0,
                    "_position": n,
                    "line": line.rstrip("\n"),
                }
                for n, line in enumerate(stream)
            )
            yield from map(
                pa.RecordBatch.from_pylist, map(list, batched(rows, _LINES_PER_BATCH))
            )


def _decode_file_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))
