"""Binary files that tasks read and write themselves, on any shared file system that Arrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, path = FileSystem.from_uri(uri)
    return files.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and name it when it is whole, so that a task can safely be run again."""
    files, path = FileSystem.from_uri(uri)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    stream = files.open_output_stream(draft)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(draft)
        raise
    files.move(draft, path)
