"""File operations for local, HDFS and object store paths, using the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def move_to(self, path: str) -> None:
        """Move to ``path`` with a single rename. Raises ``FileExistsError`` instead of overwriting."""
        target = Location(self.spark, path)
        if target.exists():
            raise FileExistsError(path)
        parent = target._handle.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {path}")

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a staging file and renaming it."""
        staging_file = Location(self.spark, staging_path(self.path))
        stream = self._files.create(staging_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self.path)

    def text_or_create(self, text: str) -> str:
        """Return the file's contents, creating it with ``text`` if it does not exist."""
        if self.exists():
            return self.read_text()
        self.write_text(text)
        return text


def staging_path(path: str) -> str:
    """Return a unique sibling of ``path``. Spark's readers skip it because of the leading underscore."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )


class ManagedFolders:
    """A registry of directories created by this process. The library never deletes any others."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        """Register ``path`` as created by this process."""
        self._paths.add(path)

    def remove(self, spark: SparkSession, paths: list[str] | None = None) -> None:
        """Delete the registered directories among ``paths``, or all of them if ``paths`` is None."""
        for path in self._paths & set(self._paths if paths is None else paths):
            directory = Location(spark, path)
            directory._files.delete(directory._handle, True)
            self._paths.remove(path)
