"""File and directory utilities for any Hadoop-compatible file system.

Delete operations are deliberately omitted.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def sibling(self, label: str) -> Location:
        """Return a unique sibling path, prefixed with an underscore so that Spark ignores it."""
        _, path = self._resolve()
        parent = Location(self.spark, path.getParent().toString())
        return parent / f"_{path.getName()}.{label}-{uuid.uuid4().hex}"

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._resolve()[1].toString()

    def matches(self) -> list[Location]:
        """Expand this path as a glob pattern. Wildcards skip hidden files and directories."""
        fs, path = self._resolve()
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        glob_parts = set(path.toString().split("/"))

        def is_hidden(match: str) -> bool:
            return any(
                name.startswith(_HIDDEN_PREFIXES)
                for name in set(match.split("/")) - glob_parts
            )

        return [
            Location(self.spark, match)
            for match in matched_paths
            if not is_hidden(match)
        ]

    def escaped(self) -> str:
        """Return this path with glob metacharacters escaped."""
        return _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        base_path, other_path = (
            location.qualified().rstrip("/") for location in (self, other)
        )
        return f"{other_path}/".startswith(f"{base_path}/")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name for name in entry_names if not name.startswith(_HIDDEN_PREFIXES)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or ``None``."""
        fs, path = (self / pattern)._resolve()
        matches = fs.globStatus(path)
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_file = self.sibling("draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)
