"""Directory operations on any file system that Spark is configured for."""

import re
from contextlib import ExitStack

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path that Python tasks can use to access the directory."""
        uri = self.uri()
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"Cannot make the folder {self.uri()}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def contains(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the directory."""
        return self._files.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory to the relative path ``new_name``, which must not already exist."""
        if self.contains(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri()}")

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI. Fails if the file already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(self._child(name)).toString()

    def make_temporary(self, name: str, cleanup: ExitStack | None = None) -> str:
        """Create a subdirectory that is deleted when ``cleanup`` closes or the application ends, and return its path."""
        child = self._child(name)
        if self.contains(name) or not self._files.mkdirs(child):
            raise OSError(f"Cannot make a new folder {name} in {self.uri()}")
        self._files.deleteOnExit(child)
        if cleanup:
            cleanup.callback(self._files.cancelDeleteOnExit, child)
            cleanup.callback(self._files.delete, child, True)
        return child.toString()

    def _child(self, name: str):
        return self._path_type(self._path, name)
