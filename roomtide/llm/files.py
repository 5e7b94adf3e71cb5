"""Binary file writes and byte-range reads from tasks, on any Arrow-supported file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext

from roomtide.task_files import resolve_file_system


@contextmanager
def new_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a unique file name and a stream to a temporary file, renamed to that name on success.

    Tasks return these names in an index that Spark commits. Orphan files from failed or duplicate
    task attempts are never indexed, so readers do not see them.
    """
    fs, folder = resolve_file_system(folder_uri)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{name}.open", compression=None) as stream:
        yield name, stream
    fs.move(f"{folder}/{name}.open", f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = resolve_file_system(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")
