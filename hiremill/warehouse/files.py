"""Read and write small control files on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


class Folder:
    """A directory on a Hadoop file system. Lists, reads and adds files, but never deletes them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._system.isFile(self._path(name))

    def must_exist(self) -> None:
        """Raise ``FileNotFoundError`` if the root path does not exist."""
        if not self._system.exists(self._new_path(self.root)):
            raise FileNotFoundError(self.root)

    def depth(self) -> int:
        """Return the number of components in the qualified root path. Raises if it is missing."""
        self.must_exist()
        return self._system.makeQualified(self._new_path(self.root)).depth()

    def data_names(self, pattern: str) -> list[str]:
        """Like ``matching``, but exclude the hidden and marker files that Spark skips."""
        return [
            name for name in self.matching(pattern) if not re.search("(^|/)[._]", name)
        ]

    def path_within(self) -> Column:
        """Return each row's file path relative to the root, for use in a scan of this directory."""
        prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{0,{self.depth()}}}/"
        encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
        # Spark reports the path as a URI, so escape "+" to avoid decoding it as a space.
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))

    def matching(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last name that matches a glob pattern, or ``None`` if there is no match."""
        matches = self._glob(pattern)
        return self._name(matches[len(matches) - 1], pattern) if matches else None

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{name}")

    def _path(self, name: str):
        return self._new_path(f"{self.root}/{name}")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        components = status.getPath().toString().split("/")
        return "/".join(components[-len(pattern.split("/")) :])
