"""Hadoop FileSystem wrappers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileInfo:
    """Metadata for a file or folder in a directory listing."""

    name: str
    size: int
    modified_ms: int


class Location:
    """A Hadoop path with basic file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def listing(self) -> list[FileInfo]:
        """List a folder's entries sorted by name, or a file's own entry; empty for a missing path.

        Like Spark, this skips hidden entries whose names start with a dot or an underscore.
        """
        if not self.exists():
            return []
        entries = (
            FileInfo(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._files.listStatus(self._path)
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith((".", "_"))
        )

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A folder created by the current run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately and cancel its deletion on exit."""
        super().remove()
        self._files.cancelDeleteOnExit(self._path)
