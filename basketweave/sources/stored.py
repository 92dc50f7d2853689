"""Parquet tables with exactly-once batch writes.

A commit writes a new data folder and then a small manifest, named after the batch, that lists the
table's current folders. A crash in between leaves the table unchanged, and a batch that already
has a manifest is skipped. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from basketweave.plans.limits import TASK_BYTES
from basketweave.sources.files import Location

BatchId = int | str
CombineFn = Callable[[DataFrame], DataFrame]
_FolderEntry = dict[str, Any]

_VERSION_DIGITS = 12
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS
_MAX_APPENDED_FOLDERS = 64


class StoredTable:
    """A table under ``path`` that supports idempotent merge, append and replace operations.

    ``combine`` aggregates rows to one per key. It must be associative and commutative, as sums,
    maxima and set unions are. Without it, the table keeps every row.

    ``part`` is an integer SQL expression to partition by, such as a day. It must have at most a few
    thousand distinct values and be the same for all rows of a key. Each partition has its own
    folders, and a batch only modifies those of the partitions it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn | None = None,
        part: str | None = None,
    ):
        self._spark = spark
        self._commits = Location(spark, path) / "commits"
        self._data = Location(spark, path) / "data"
        self._combine = combine or (lambda rows: rows)
        self._part = None if part is None else expr(f"coalesce({part}, 0) AS part")

    def version(self) -> int:
        """Return the number of committed batches."""
        latest = self._commits.last_match(f"{_VERSION_GLOB}-*")
        return int(latest[:_VERSION_DIGITS]) + 1 if latest else 0

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.version() > 0

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        return (
            self._commits.last_match(f"{_VERSION_GLOB}-{_batch_file_name(batch_id)}")
            is not None
        )

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return self._manifest()["notes"]

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        if self._part is None:
            return {0}
        return {part for (part,) in rows.select(self._part).distinct().collect()}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the latest commit."""
        manifest = self._manifest()
        if "schema" not in manifest:
            raise FileNotFoundError(
                f"nothing has been committed to {self._commits.path}"
            )
        folders = [
            entry
            for entry in manifest["folders"]
            if parts is None or _part(entry) in parts
        ]
        rows = self._scan(manifest, folders)
        return (
            rows
            if len(folders) == len(set(map(_part, folders)))
            else self._combine(rows)
        )

    def merge(self, batch_id: BatchId, rows: DataFrame, **notes: Any) -> None:
        """Upsert a batch into the table: update existing keys and insert new ones.

        Rewriting the whole table for every small batch gets more expensive as the table grows.
        Instead, the batch is compacted with the newest folders of its partitions while each is at
        most twice the size selected so far, and :meth:`read` combines the few remaining folders.
        Each row is therefore rewritten a logarithmic number of times.
        """
        if self.has_batch(batch_id):
            return
        manifest, to_compact = self._manifest(), []
        parts = self.parts_of(rows) if manifest["folders"] else set()
        for part in parts:
            part_folders = [
                folder for folder in manifest["folders"] if _part(folder) == part
            ]
            compaction_bytes = TASK_BYTES.of(self._spark) / len(parts)
            while part_folders and part_folders[-1]["bytes"] <= 2 * compaction_bytes:
                to_compact.append(part_folders.pop())
                compaction_bytes += to_compact[-1]["bytes"]
        if to_compact:
            rows = rows.unionByName(self._scan(manifest, to_compact))
        retained = [
            folder for folder in manifest["folders"] if folder not in to_compact
        ]
        self._commit(batch_id, rows, retained, notes)

    def append(self, batch_id: BatchId, rows: DataFrame, **notes: Any) -> None:
        """Append a batch without rewriting data, or merge it if there are too many folders."""
        folders = self._manifest()["folders"]
        if len(folders) >= _MAX_APPENDED_FOLDERS:
            self.merge(batch_id, rows, **notes)
        elif not self.has_batch(batch_id):
            self._commit(batch_id, rows, folders, notes)

    def replace(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        parts: Collection[int] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        if not self.has_batch(batch_id):
            folders = [] if parts is None else self._manifest()["folders"]
            retained = [folder for folder in folders if _part(folder) not in parts]
            self._commit(batch_id, rows, retained, notes)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for a retention job to expire."""
        referenced = {folder["name"] for folder in self._manifest()["folders"]}
        names = (
            name
            for write_id in self._data.names()
            for name in self._folders_in(write_id)
        )
        return [(self._data / name).path for name in names if name not in referenced]

    def _manifest(self) -> dict[str, Any]:
        latest = self._commits.last_match(f"{_VERSION_GLOB}-*")
        return (
            (self._commits / latest).read_json()
            if latest
            else {"folders": [], "notes": {}}
        )

    def _scan(
        self, manifest: Mapping[str, Any], folders: list[_FolderEntry]
    ) -> DataFrame:
        paths = [(self._data / folder["name"]).path for folder in folders]
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _folders_in(self, write_id: str) -> list[str]:
        if self._part is None:
            return [write_id]
        return [f"{write_id}/{name}" for name in (self._data / write_id).names()]

    def _commit(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        retained: list[_FolderEntry],
        notes: dict[str, Any],
    ) -> None:
        rows = self._combine(rows)
        write_id = uuid.uuid4().hex
        writer = rows.write
        if self._part is not None:
            partitioned = rows.select("*", self._part).hint("rebalance", "part")
            writer = partitioned.write.partitionBy("part")
        writer.parquet((self._data / write_id).path)
        added = [
            {"name": n, "bytes": (self._data / n).size()}
            for n in self._folders_in(write_id)
        ]
        manifest = {
            "folders": retained + added,
            "schema": rows.schema.jsonValue(),
            "notes": notes,
        }
        commit_name = (
            f"{self.version():0{_VERSION_DIGITS}d}-{_batch_file_name(batch_id)}"
        )
        (self._commits / commit_name).write_json(manifest)


def _part(folder: _FolderEntry) -> int:
    return int(folder["name"].partition("/part=")[2] or 0)


def _batch_file_name(batch_id: BatchId) -> str:
    return f"{quote(str(batch_id), safe='')}.json"
