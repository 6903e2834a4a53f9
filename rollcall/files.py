"""Path utilities for small metadata files and directories on any file system Spark can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path without percent-encoding, as Spark readers and writers expect."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern. Return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path, glob_filter)
        ]

    def total_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = HadoopPath(self._spark, f"{self._text}.{uuid4().hex}.draft")
        temp_path.write_text(text)
        temp_path.rename(self)

    def rename(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        renamed = not target.exists() and self._system.rename(self._path, target._path)
        # If the target directory is created after the check, Hadoop moves the source into it and reports success.
        if not renamed or (target / self._path.getName()).exists():
            raise FileExistsError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
