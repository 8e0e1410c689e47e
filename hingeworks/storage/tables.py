"""Versioned Parquet tables with atomic commits, so writes are safe to retry or interrupt.

``mode("overwrite")`` deletes the old table before the new one exists. Here each write goes to its
own directory and is committed by a small manifest that references it::

    <table>/v000002-9f3c1a7e/part-*.parquet
    <table>/_versions/000002.json

An interrupted write leaves an orphaned directory that readers never see. Nothing is ever deleted.
Each table supports only one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from hingeworks.operators.joins import fits_broadcast, measure
from hingeworks.operators.rows import get_latest_per_key
from hingeworks.storage import filesystem


class VersionedTable:
    """A table stored as numbered versions that can be read individually or together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests: dict[int, dict] = {}

    @cached_property
    def versions(self) -> list[int]:
        """Committed versions, ascending. Listed once, then updated by this instance's writes."""
        names = filesystem.list_names(self.spark, f"{self.path}/_versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def latest(self) -> int:
        if not self.versions:
            raise FileNotFoundError(f"no finished write found at {self.path}")
        return self.versions[-1]

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        parquet_options: Mapping[str, str | int] | None = None,
        **properties,
    ) -> int:
        """Commit ``rows`` and JSON-serializable ``properties`` as the next or the given version.

        Writing an existing version is a no-op, so micro-batch replays are idempotent.
        """
        if version is None:
            version = self.versions[-1] + 1 if self.versions else 0
        if version in self.versions:
            return version
        folder = f"v{version:06d}-{uuid4().hex[:8]}"
        writer = rows.write.options(**(parquet_options or {}))
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        manifest = {
            "folder": folder,
            "schema": rows.schema.jsonValue(),
            "properties": properties,
        }
        filesystem.create_file_atomically(
            self.spark, self._manifest_path(version), json.dumps(manifest).encode()
        )
        self.versions = sorted([*self.versions, version])
        return version

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given versions, defaulting to the latest version."""
        manifests = [self._manifest(version) for version in versions or [self.latest()]]
        folders = [f"{self.path}/{manifest['folder']}" for manifest in manifests]
        schema = StructType.fromJson(manifests[-1]["schema"])
        return self.spark.read.schema(schema).parquet(*folders)

    def read_all(self) -> DataFrame:
        """Read the union of all versions. Intended for append-only tables."""
        return self.read(self.versions)

    def properties(self, version: int | None = None) -> dict:
        return self._manifest(self.latest() if version is None else version)[
            "properties"
        ]

    def size_in_bytes(self, version: int) -> int:
        return filesystem.size(
            self.spark, f"{self.path}/{self._manifest(version)['folder']}"
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:06d}.json"

    def _manifest(self, version: int) -> dict:
        if version not in self._manifests:
            manifest = filesystem.read(self.spark, self._manifest_path(version))
            self._manifests[version] = json.loads(manifest)
        return self._manifests[version]


class KeyedTable:
    """A merge-on-read table keeping the highest ``order`` row per key, regardless of arrival order.

    An upsert writes only its own rows. Once a read would have to merge ``max_versions``, the next
    upsert compacts the newest versions, including older ones while each is at most twice the total
    size of those after it. A large table is thus rewritten only when its changes approach its size.

    Rows are sorted by ``sort_by`` within partitions, so filters on it can skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str],
        sort_by: str | None = None,
        max_versions: int = 32,
    ):
        self._table = VersionedTable(spark, path)
        self._key = key
        self._order = order
        self._sort_by = sort_by
        self._max_versions = max_versions

    @property
    def versions(self) -> list[int]:
        return self._table.versions

    def properties(self) -> dict:
        return self._table.properties()

    def upsert(self, rows: DataFrame, version: int, **properties) -> bool:
        """Upsert ``rows``, which must have unique keys.

        Versions must increase. Repeating a version is a no-op and returns False.
        """
        if version in self.versions:
            return False
        if versions_to_compact := self._versions_to_fold():
            rows = self._newest(self._table.read(versions_to_compact).unionByName(rows))
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._sort_by)
        properties["merge_by"] = {"key": list(self._key), "order": list(self._order)}
        properties["since"] = (
            self._since(versions_to_compact[0]) if versions_to_compact else version
        )
        self._table.write(rows, version, **properties)
        return True

    def read(self) -> DataFrame:
        """Read the current rows. If the changed keys fit in a broadcast, shuffle only their rows."""
        base_version, *delta_versions = self._live_versions() or [self._table.latest()]
        base_df = self._table.read([base_version])
        if not delta_versions:
            return base_df
        changes_df = self._table.read(delta_versions)
        keys_df = changes_df.select(*self._key)
        if not fits_broadcast(measure(keys_df)):
            return self._newest(base_df.unionByName(changes_df))
        join_condition = [base_df[name].eqNullSafe(keys_df[name]) for name in self._key]
        matched_df, unmatched_df = (
            base_df.join(broadcast(keys_df), join_condition, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._newest(matched_df.unionByName(changes_df))
        )

    def read_unmerged(self) -> DataFrame:
        """Read current and superseded rows, so callers can filter them before any shuffle."""
        return self._table.read(self._live_versions())

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self._key, self._order)

    def _since(self, version: int) -> int:
        """Return the earliest version whose rows are included in ``version``."""
        return self._table.properties(version).get("since", version)

    def _live_versions(self) -> list[int]:
        live_versions = []
        for version in reversed(self.versions):
            if not live_versions or version < self._since(live_versions[0]):
                live_versions.insert(0, version)
        return live_versions

    def _versions_to_fold(self) -> list[int]:
        live_versions = self._live_versions()
        if len(live_versions) < self._max_versions:
            return []
        sizes = [self._table.size_in_bytes(version) for version in live_versions]
        start = len(live_versions) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return live_versions[start:]


def store(rows: DataFrame, path: str, **properties) -> DataFrame:
    """Write ``rows`` as the latest version of the table at ``path`` and read that version back."""
    table = VersionedTable(rows.sparkSession, path)
    return table.read([table.write(rows, **properties)])


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, whether written as snapshots or upserts."""
    table = VersionedTable(spark, path)
    if merge_by := table.properties().get("merge_by"):
        return KeyedTable(spark, path, **merge_by).read()
    return table.read()
