"""Read a directory tree of many small files into a DataFrame of paths and full contents.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and they hold the
whole listing on the driver. Here the listing is a DataFrame built by executor tasks. Tasks access
files through ``pyarrow.fs``, which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

import math
import os
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain
from posixpath import join
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from hingeworks.operators.rows import create_report_df
from hingeworks.storage import filesystem
from hingeworks.storage.scratch import stage

ENTRIES_PER_TASK = 20_000
FOLDERS_PER_TASK = 200
BYTES_PER_TASK = 128 * 2**20
BYTES_PER_BATCH = 16 * 2**20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 16 * 2**10

DOCUMENT_SCHEMA = "file_name string, content string"
_ENTRY_SCHEMA = "file_name string, is_folder boolean, size bigint"


class _Entry(NamedTuple):
    file_name: str
    is_folder: bool
    size: int


class _DirectoryTree(NamedTuple):
    """Executor-side access to a directory tree. Paths are relative to ``base``."""

    system: fs.FileSystem
    base: str

    def entries(self, folder: str) -> Iterator[_Entry]:
        """Yield the direct children of ``folder``. Local and mounted listings are streamed."""
        path = join(self.base, folder)
        if not isinstance(self.system, fs.LocalFileSystem):
            for entry in self.system.get_file_info(fs.FileSelector(path)):
                yield _Entry(
                    join(folder, entry.base_name), not entry.is_file, entry.size or 0
                )
            return
        with os.scandir(path) as listing:
            for entry in listing:
                if entry.is_dir():
                    yield _Entry(join(folder, entry.name), True, 0)
                elif entry.is_file():
                    yield _Entry(join(folder, entry.name), False, entry.stat().st_size)

    def read(self, name: str) -> bytes:
        with self.system.open_input_stream(
            join(self.base, name), compression=None
        ) as stream:
            return stream.read()


def read_folder(
    spark: SparkSession,
    path: str,
    description: str = "folder",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Return ``(file_name, content)`` for every file under ``path``, including empty files.

    ``file_name`` is relative to ``path``. Invalid UTF-8 bytes are replaced with U+FFFD.

    Subdirectories are listed in parallel, but a single directory's listing cannot be split across
    tasks. For a very large directory, pass a ``manifest`` of ``file_name`` and ``size``, such as a
    bucket inventory. Listing is then skipped and only those files are read.
    """
    filesystem.require_exists(spark, path, description)
    root = filesystem.to_arrow_uri(filesystem.qualified_uri(spark, path))
    if manifest is None:
        files_df, cost_bytes = _list_tree(spark, root)
    else:
        files_df = manifest.select("file_name")
        cost_bytes = manifest.agg(F.sum(col("size") + OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / BYTES_PER_TASK)
    )
    repartitioned_df = files_df.repartition(num_partitions, "file_name")
    return repartitioned_df.mapInArrow(partial(_read_files, root), DOCUMENT_SCHEMA)


def _list_tree(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Return all file names under ``root`` and their estimated read cost in bytes."""
    pending_df = create_report_df(spark, [("",)], "file_name string")
    listings, cost_bytes = [], 0
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(
            partial(_walk, root, ENTRIES_PER_TASK), _ENTRY_SCHEMA
        )
        entries_df = entries_df.observe(
            observation,
            count_if("is_folder").alias("folders"),
            F.sum(col("size") + OPEN_COST_BYTES).alias("bytes"),
        )
        listing_df = stage(entries_df, "listing")
        listings.append(listing_df.filter("NOT is_folder").select("file_name"))
        cost_bytes += observation.get["bytes"] or 0
        num_folders = observation.get["folders"]
        if not num_folders:
            return reduce(DataFrame.union, listings), cost_bytes
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_folders // FOLDERS_PER_TASK
        )
        pending_df = (
            listing_df.filter("is_folder")
            .select("file_name")
            .repartition(num_partitions, "file_name")
        )


def _walk(
    root: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (name for batch in batches for name in batch["file_name"].to_pylist())
    tree = _DirectoryTree(*fs.FileSystem.from_uri(root))
    for entries in batched(
        _list_entries_recursively(tree, folders, budget), ENTRIES_PER_TASK
    ):
        yield pa.record_batch(list(map(pa.array, zip(*entries))), list(_Entry._fields))


def _list_entries_recursively(
    tree: _DirectoryTree, folders: Iterable[str], budget: int
) -> Iterator[_Entry]:
    """Yield files depth-first. After ``budget`` entries, yield subdirectories without recursing."""
    stack = [chain.from_iterable(map(tree.entries, folders))]
    while stack:
        entry = next(stack[-1], None)
        budget -= 1
        if entry is None:
            stack.pop()
        elif entry.is_folder and budget > 0:
            stack.append(tree.entries(entry.file_name))
        else:
            yield entry


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = _DirectoryTree(*fs.FileSystem.from_uri(root))
    names, contents, buffered_bytes = [], [], 0
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            data = tree.read(name)
            names.append(name)
            contents.append(data.decode(errors="replace"))
            buffered_bytes += len(data)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.record_batch({"file_name": names, "content": contents})
                names, contents, buffered_bytes = [], [], 0
    if names:
        yield pa.record_batch({"file_name": names, "content": contents})
