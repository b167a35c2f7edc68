"""Parquet tables with atomic multi-table commits, one load at a time.

A load writes its rows to new folders and then publishes a small manifest file listing each table's
current folders. Readers use the latest manifest, so they see either all of a load or none of it, and
a load that fails partway can simply be rerun. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sources.files import Folder
from stockwright.sources.tables import empty_frame

_MANIFEST_DIR = "_manifests"
_UNPARTITIONED = ""


class ConcurrentLoad(RuntimeError):
    """Another writer committed while this load was running; none of this load's changes are visible."""


class TableStore:
    """The committed state of a folder of tables. Every call rereads the latest manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known_version = 0

    def schema(self, table: str) -> StructType | None:
        """The table's columns in order, or None if it does not exist yet."""
        entry = self._manifest()["tables"].get(table)
        return entry and StructType.fromJson(entry["schema"])

    def read(
        self,
        table: str,
        default_schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions.

        If the table does not exist yet, return an empty DataFrame with ``default_schema``. Columns
        added after a file was written are null for that file's rows.
        """
        entry = self._manifest()["tables"].get(table)
        if entry is None:
            return empty_frame(self.spark, default_schema)
        return _scan(self, entry, _live_folders(entry, partitions))

    def location(
        self, table: str, partitions: Collection[str] | None = None
    ) -> str | None:
        """Return a glob for the live folders of a table or the given partitions, or None if there are none."""
        entry = self._manifest()["tables"].get(table)
        rel_paths = entry and _live_folders(entry, partitions)
        return self.folder.path(f"{{{','.join(rel_paths)}}}") if rel_paths else None

    def begin(self) -> Load:
        """Start a load."""
        return Load(self, self._manifest())

    def obsolete_paths(self) -> list[str]:
        """List folders that the latest manifest does not reference: replaced data and uncommitted loads.

        Intended for the deployment's retention job, which should not run concurrently with a load.
        """
        obsolete = []
        for table, entry in self._manifest()["tables"].items():
            live_paths = set(_live_folders(entry))
            live_load_dirs = {rel_path.split("/")[1] for rel_path in live_paths}
            for load_dir in self.folder.names_in(table):
                rel_path = f"{table}/{load_dir}"
                if load_dir not in live_load_dirs:
                    obsolete.append(rel_path)
                elif rel_path not in live_paths:
                    obsolete += sorted(
                        set(_partition_folders(self.folder, rel_path).values())
                        - live_paths
                    )
        return [self.folder.path(rel_path) for rel_path in obsolete]

    def _manifest(self) -> dict:
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        step = 1
        while step:
            if self.folder.exists(_manifest_name(self._known_version + step)):
                self._known_version, step = self._known_version + step, 2 * step
            else:
                step //= 2
        if self._known_version == 0:
            return {"version": 0, "tables": {}}
        return json.loads(self.folder.read_text(_manifest_name(self._known_version)))


class Load:
    """A transaction on a store's tables. Its changes are invisible until ``commit``.

    ``partition_by`` names the partition column, whose values must be short, plain strings. It is not
    part of the table's schema.

    Attributes:
        version: The store version that this load will have once committed.
        position: The input offset loaded so far, as a number or string; initially None. An updated
            offset is committed together with the load's rows, so replayed input can be detected.
    """

    def __init__(self, store: TableStore, manifest: dict):
        self.store = store
        self.version = manifest["version"] + 1
        self.position = manifest.get("position")
        self._tables = manifest["tables"]
        self._written: dict[str, dict[str, str]] = {}

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table."""
        partitions = self._write(table, rows, partition_by)
        for partition, rel_path in self._written[table].items():
            partitions.setdefault(partition, []).append(rel_path)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the whole table or, with ``partition_by``, only the partitions present in ``rows``."""
        partitions = self._write(table, rows, partition_by)
        partitions.update(
            {
                partition: [rel_path]
                for partition, rel_path in self._written[table].items()
            }
        )

    def clear(self, table: str, partitions: Collection[str] | None = None) -> None:
        """Truncate a table, or only the given partitions."""
        live_partitions = self._tables.get(table, {}).get("partitions", {})
        for partition in list(live_partitions if partitions is None else partitions):
            live_partitions.pop(partition, None)

    def written_rows(self, table: str) -> DataFrame:
        """Read back the files from this load's most recent write to a table."""
        return _scan(self.store, self._tables[table], self._written[table].values())

    def commit(self) -> None:
        """Publish all changes atomically."""
        folder = self.store.folder
        staging_path = f"_drafts/{uuid4().hex}.json"
        manifest = {
            "version": self.version,
            "position": self.position,
            "tables": self._tables,
        }
        folder.write_text(staging_path, json.dumps(manifest, ensure_ascii=False))
        try:
            folder.rename(staging_path, _manifest_name(self.version))
        except FileExistsError as error:
            raise ConcurrentLoad(
                f"{folder.uri} changed during this load; run it again"
            ) from error

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None
    ) -> dict[str, list[str]]:
        folder = self.store.folder
        rel_path = f"{table}/load-{self.version:06d}-{uuid4().hex[:12]}"
        rows.write.parquet(folder.path(rel_path), partitionBy=partition_by)
        self._written[table] = (
            _partition_folders(folder, rel_path)
            if partition_by
            else {_UNPARTITIONED: rel_path}
        )
        entry = self._tables.setdefault(table, {"partitions": {}})
        entry["schema"] = StructType(
            [field for field in rows.schema if field.name != partition_by]
        ).jsonValue()
        return entry["partitions"]


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _live_folders(entry: dict, partitions: Collection[str] | None = None) -> list[str]:
    selected = [
        rel_paths
        for key, rel_paths in entry["partitions"].items()
        if partitions is None or key in partitions
    ]
    return list(chain.from_iterable(selected))


def _scan(store: TableStore, entry: dict, rel_paths: Iterable[str]) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    paths = [store.folder.path(rel_path) for rel_path in rel_paths]
    return (
        store.spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(store.spark, schema)
    )


def _partition_folders(folder: Folder, rel_path: str) -> dict[str, str]:
    return {
        child.partition("=")[2]: f"{rel_path}/{child}"
        for child in folder.names_in(rel_path)
        if "=" in child
    }
