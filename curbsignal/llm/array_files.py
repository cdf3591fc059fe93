"""Files of named NumPy arrays that tasks write to shared storage and memory-map."""

from __future__ import annotations

import os
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs


def is_local_path(path: str) -> bool:
    """Return whether ``path`` is on the local filesystem rather than in HDFS or an object store."""
    return urlsplit(path).scheme in ("", "file")


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(os.path.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None)


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is local."""
    filesystem, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if is_local_path(path)
        else filesystem.open_input_file(fs_path)
    )


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write 1-D arrays as a single row of an uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def read_arrays(path: str) -> dict[str, np.ndarray]:
    """Read a file's arrays. For a local file they are zero-copy views of pages shared across processes."""
    with open_for_reading(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if is_local_path(path):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
