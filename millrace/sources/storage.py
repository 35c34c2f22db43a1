"""Minimal file operations for tables, on any file system that Spark supports.

There is deliberately no way to overwrite a file, or to delete one created by an earlier run or
another job.
"""

import os
import posixpath
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A data file's size and its path relative to the listed directory."""

    path: str
    n_bytes: int


class Storage:
    """A wrapper around the Hadoop file system for ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(root).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def locate(self, path: str) -> str:
        """Return the full path, for use with Spark readers and writers."""
        return posixpath.join(self.root, path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, for callers that would default to ``file:``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str = "") -> bool:
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str = "") -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create the folder {self.locate(path)}")

    def new_folder(self, prefix: str) -> str:
        """Register and return a unique directory name. Only these directories can be deleted."""
        directory = f"{prefix}{uuid4().hex}"
        self._own_folders.add(directory)
        return directory

    def is_own(self, directory: str) -> bool:
        """Return whether :meth:`new_folder` registered this directory or one of its ancestors."""
        parts = posixpath.normpath(directory).split("/")
        return any(
            "/".join(parts[: i + 1]) in self._own_folders for i in range(len(parts))
        )

    def remove_own(self, directory: str, *, at_exit: bool = False) -> None:
        """Delete a directory owned by this instance, immediately or on application exit."""
        if not self.is_own(directory):
            raise PermissionError(f"{self.locate(directory)} was not made by this run")
        self._own_folders.discard(directory)
        if at_exit:
            self._fs.deleteOnExit(self._path(directory))
        elif not self._fs.delete(self._path(directory), True) and self.exists(
            directory
        ):
            raise OSError(f"cannot remove {self.locate(directory)}")

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(self.locate(destination))
        self.make_folder(posixpath.dirname(destination))
        if not self._fs.rename(self._path(source), self._path(destination)):
            error_class = FileExistsError if self.exists(destination) else OSError
            raise error_class(
                f"cannot move {self.locate(source)} to {self.locate(destination)}"
            )

    def data_files(self, directory: str = "") -> list[DataFile]:
        """Recursively list the files in a directory, skipping those Spark treats as hidden."""
        files = []
        for status in (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        ):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isFile():
                files.append(DataFile(name, status.getLen()))
            else:
                subdir_files = self.data_files(posixpath.join(directory, name))
                files.extend(
                    DataFile(f"{name}/{path}", n_bytes)
                    for path, n_bytes in subdir_files
                )
        return files

    def parquet_size(self, path: str = "") -> tuple[int, int]:
        """Return the row count and row group count from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(self._fs.getConf(), self._path(path))
        try:
            return reader.getRecordCount(), reader.getRowGroups().size()
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a small file atomically.

        If concurrent writers create the same path, all but one get ``FileExistsError``.
        """
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self._fs.getUri().getScheme() == "file":
                # A POSIX rename would overwrite another writer's file; a hard link fails instead.
                os.link(self._local_path(temp_path), self._local_path(path))
            else:
                self.move(temp_path, path)
        finally:
            self._fs.delete(self._path(temp_path), False)

    def _local_path(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def _path(self, path: str):
        return self._hadoop_path(self.locate(path))
