"""Path utilities for any file system that Spark is configured to use."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def _at(self, path: str) -> "Location":
        """Return another location on the same file system, reusing the FileSystem handle to avoid a lookup."""
        other = object.__new__(Location)
        other._make_path, other._files, other._path = (
            self._make_path,
            self._files,
            self._make_path(path),
        )
        other.path = other._path.toString()
        return other

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self.path}/{name}")

    def beside(self, suffix: str) -> "Location":
        """Return the hidden sibling path ``_<name>.<suffix>``, which readers of the parent directory skip."""
        parent, _, name = self.path.rpartition("/")
        return self._at(f"{parent}/_{name}.{suffix}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def stamp(self) -> str:
        """Hash the path, size and modification time of this file, or of every file under this directory."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        listing = self._files.listFiles(self._path, True)
        entries = []
        while listing.hasNext():
            status = listing.next()
            entries.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_absent()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory, which must not already exist."""
        self.require_absent()
        self._files.mkdirs(self._path)

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content, indent=1))

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self.beside(uuid.uuid4().hex)
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A directory created on construction and deleted by application exit. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[Location]:
    """Yield a staging directory that is renamed to ``path`` when the block succeeds.

    Fails before any work is done if ``path`` already exists. Partial output is never visible at ``path``.
    """
    target = Location(spark, path)
    target.require_absent()
    staging_dir = TemporaryFolder(spark, target.beside(uuid.uuid4().hex).path)
    yield staging_dir
    staging_dir.move_to(target)
