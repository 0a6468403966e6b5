"""Paths on Spark's configured file system, for the few files that are not read or written as DataFrames."""

from __future__ import annotations

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A ``pathlib``-like wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._context = spark.sparkContext
        self._hadoop_conf = self._context._jsc.hadoopConfiguration()
        path = self._hadoop_class("Path")(str(location))
        self._fs = path.getFileSystem(self._hadoop_conf)
        self._path = self._fs.makeQualified(path)
        self._made_by_this_run = False

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> HadoopPath:
        return self._at(self._path.suffix(f"/{child}"))

    @property
    def parent(self) -> HadoopPath:
        return self._at(self._path.getParent())

    def hidden_child(self) -> HadoopPath:
        """Return a unique hidden path in this directory, which Spark's readers ignore."""
        return self / f".{uuid.uuid4().hex}.tmp"

    def as_uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this directory's entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str) -> int:
        """Count this directory's entries that match a glob pattern."""
        return len(self._entries(pattern))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_new_folder(self) -> HadoopPath:
        """Create this directory, which must not exist yet. Only the instance that created it can remove it."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._made_by_this_run = True
        return self

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on application exit."""
        self.make_new_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory that :meth:`make_new_folder` created."""
        if not self._made_by_this_run:
            raise PermissionError(
                f"{self} was not created by this run and will not be removed"
            )
        self._fs.delete(self._path, True)

    def rename_onto(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, overwriting any existing file."""
        if not target.exists():
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"could not rename {self} to {target}")
            return
        rename_option = self._hadoop_class("Options$Rename")
        options = self._context._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._path.toUri(), self._hadoop_conf
        )
        file_context.rename(self._path, target._path, options)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, contents: bytes) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        temp_file = self.parent.hidden_child()
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()
        temp_file.rename_onto(self)

    def read_json(self) -> Any:
        """Parse this file as JSON, or return None if it does not exist."""
        return json.loads(self.read_bytes()) if self.exists() else None

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=1).encode())

    def claim(self, file_name: str, document: Any) -> bool:
        """Create this directory with a JSON file, returning True for only one of any concurrent callers.

        ``document`` must be unique to the caller. A file rename can overwrite its target, but a directory
        rename never overwrites a non-empty directory.
        """
        temp_dir = self.parent.hidden_child().make_new_folder()
        (temp_dir / file_name).write_json(document)
        expected_bytes = (temp_dir / file_name).read_bytes()
        if self.exists() or not self._fs.rename(temp_dir._path, self._path):
            temp_dir.remove()
        return (self / file_name).read_bytes() == expected_bytes

    def _at(self, path: Any) -> HadoopPath:
        clone = copy.copy(self)
        clone._path, clone._made_by_this_run = path, False
        return clone

    def _entries(self, pattern: str) -> Any:
        if not self.exists():
            return []
        return self._fs.listStatus(
            self._path, self._hadoop_class("GlobFilter")(pattern)
        )

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")
