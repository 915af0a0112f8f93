"""Basic file operations for any file system that Spark can write to.

PySpark does not expose Hadoop's FileSystem API, so direct JVM access is confined to this module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        """Return whether the named entry is a regular file."""
        return self._files.isFile(self._locate(name))

    def sizes(self, name: str = "") -> dict[str, int]:
        """Return entry sizes in bytes, sorted by name, excluding entries Spark treats as hidden."""
        if not self.exists(name):
            return {}
        statuses = self._files.listStatus(self._locate(name))
        entry_sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {
            entry: size
            for entry, size in entry_sizes
            if not entry.startswith(("_", "."))
        }

    def parents_of(self, pattern: str) -> list[str]:
        """Return the full parent directory path of each entry matching a glob pattern."""
        matches = self._files.globStatus(self._locate(pattern)) or ()
        return [status.getPath().getParent().toString() for status in matches]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        target = self._locate(name)
        temp_path = self._path_class(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory. The target must not already exist."""
        target = self._locate(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise FileExistsError(f"{self.path}/{name} could not become {new_name}")
