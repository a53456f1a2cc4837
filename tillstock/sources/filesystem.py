"""Directory listings and small control files on any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A path on a Hadoop-compatible file system. Table data never passes through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this is a regular file or a directory with a success marker."""
        return self._files.isFile(self._path) or (self / SUCCESS_MARKER).exists()

    def completed_at(self) -> datetime:
        """Return the modification time of the file, or of the directory's success marker."""
        target = self if self._files.isFile(self._path) else self / SUCCESS_MARKER
        mtime_ms = self._files.getFileStatus(target._path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Fail if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        session_dir = self._new_folder(prefix)
        self._files.deleteOnExit(session_dir._path)
        return session_dir.path

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir.path
        finally:
            temp_dir.delete()

    def delete(self) -> None:
        """Delete a directory recursively. Use only on directories created by this run."""
        self._files.delete(self._path, True)

    def _new_folder(self, prefix: str) -> "Location":
        subdir = self / f"{prefix}_{uuid4().hex}"
        self._files.mkdirs(subdir._path)
        return subdir
