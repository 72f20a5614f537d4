"""Parquet tables updated incrementally, with each load applied exactly once.

An upsert writes only the incoming rows to a new Parquet folder, then commits a small manifest
listing the active folders and the applied loads. Readers see the previous snapshot until the
commit, so an interrupted job never leaves a partial update. Rows with the same key are merged on
read, and the merged result is persisted during compaction.

A store supports one writer at a time. It never deletes files, because a reader may still be using
an older snapshot. A retention job may remove old manifests and the paths in ``unused_folders``.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.sources import filesystem
from corpus_stats.sources.tables import write_table

# Size-tiered compaction: this many folders with the same load count are compacted into one. After
# n loads, a table has O(log n) folders and each row has been rewritten O(log n) times.
FOLDERS_PER_COMPACTION = 4


@dataclass(frozen=True)
class TableSpec:
    """Table definition. ``combine`` merges rows by key; without it the table is append-only.

    ``combine`` must return the same result whether it is applied once or incrementally.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    partition_by: Sequence[str] = ()


class _DataFolder(NamedTuple):
    name: str
    loads: int


@dataclass
class _Manifest:
    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    folders: dict[str, list[_DataFolder]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def has(self, load: str, batch_id: int) -> bool:
        return self.applied.get(load, -1) >= batch_id

    def folders_of(self, table: str) -> list[_DataFolder]:
        return [_DataFolder(*folder) for folder in self.folders.get(table, [])]


def _select_folders_to_compact(folders: list[_DataFolder]) -> list[_DataFolder]:
    """Return the most recent folders to compact if the next load fills their size tier."""
    num_peers = FOLDERS_PER_COMPACTION - 1
    retained, tier_loads = folders, 1
    while [folder.loads for folder in retained[-num_peers:]] == [
        tier_loads
    ] * num_peers:
        retained, tier_loads = (
            retained[:-num_peers],
            tier_loads * FOLDERS_PER_COMPACTION,
        )
    return folders[len(retained) :]


class TableStore:
    """A set of named tables under one path, updated together atomically."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self.spark = spark
        self.path = path
        self._tables = tables
        self._last_seen = 0

    def read(self, table: str) -> DataFrame:
        """Read the latest committed snapshot of a table."""
        folders = self._manifest().folders_of(table)
        if not folders:
            return self.spark.createDataFrame([], self._tables[table].schema).limit(0)
        df = self._scan(table, folders)
        return df if len(folders) == 1 else self._tables[table].combine(df)

    def applied_loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        return sorted(self._manifest().applied)

    def is_applied(self, load: str, batch_id: int = 0) -> bool:
        """Return whether a load, or the given batch of a multi-batch load, has been committed."""
        return self._manifest().has(load, batch_id)

    def facts(self) -> dict[str, Any]:
        """Return the commit metadata recorded by upserts, with the latest value for each key."""
        return self._manifest().facts

    def upsert(
        self,
        changes: Mapping[str, DataFrame],
        load: str | None = None,
        batch_id: int = 0,
        facts: Mapping[str, Any] | None = None,
    ) -> bool:
        """Atomically merge rows that match existing keys and insert the rest.

        ``changes`` must have at most one row per key for each table. Named loads are idempotent:
        replaying one is a no-op that returns False. A load's batches must arrive in ascending
        order. ``facts`` holds small JSON metadata values that are committed with the rows.
        """
        manifest = self._manifest()
        if load is not None:
            if manifest.has(load, batch_id):
                return False
            manifest.applied[load] = batch_id
        manifest.version += 1
        manifest.facts |= facts or {}
        for table, df in changes.items():
            manifest.folders[table] = self._write(table, df, manifest)
        path = self._manifest_path(manifest.version)
        filesystem.publish_small_file(self.spark, path, json.dumps(asdict(manifest)))
        self._last_seen = manifest.version
        return True

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, excluding those of an in-progress upsert."""
        manifest = self._manifest()
        return [
            f"{self.path}/{table}/{name}"
            for table in self._tables
            for name in filesystem.list_subfolders(self.spark, f"{self.path}/{table}")
            if name not in dict(manifest.folders_of(table))
            and int(name.partition("-")[0]) <= manifest.version
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _newest_manifest_path(self) -> str | None:
        """Probe consecutive versions for the latest, listing the folder only if none is known."""
        version = self._last_seen
        if not filesystem.exists(self.spark, self._manifest_path(version)):
            pattern = f"{filesystem.escape_glob(self.path)}/_manifests/*.json"
            return filesystem.last_match(self.spark, pattern)
        while filesystem.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        return self._manifest_path(version)

    def _manifest(self) -> _Manifest:
        latest_path = self._newest_manifest_path()
        if latest_path is None:
            return _Manifest()
        manifest = _Manifest(
            **json.loads(filesystem.read_small_file(self.spark, latest_path))
        )
        self._last_seen = manifest.version
        return manifest

    def _scan(self, table: str, folders: Sequence[_DataFolder]) -> DataFrame:
        # Scan each folder separately: Spark cannot read multiple partitioned folders in one scan.
        paths = (
            filesystem.escape_glob(f"{self.path}/{table}/{name}") for name, _ in folders
        )
        scans = (
            self.spark.read.schema(self._tables[table].schema).parquet(path)
            for path in paths
        )
        return reduce(DataFrame.unionByName, scans)

    def _write(
        self, table: str, df: DataFrame, manifest: _Manifest
    ) -> list[_DataFolder]:
        """Write a load's rows, compacting any eligible folders, and return the active folders."""
        spec = self._tables[table]
        folders = manifest.folders_of(table)
        to_compact = _select_folders_to_compact(folders)
        if to_compact:
            df = spec.combine(self._scan(table, to_compact).unionByName(df))
        name = f"{manifest.version:012d}-{uuid.uuid4().hex}"
        write_table(df, f"{self.path}/{table}/{name}", spec.partition_by)
        retained = [folder for folder in folders if folder not in to_compact]
        return [
            *retained,
            _DataFolder(name, 1 + sum(folder.loads for folder in to_compact)),
        ]
