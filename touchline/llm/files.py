"""Binary file I/O for tasks on shared storage: a mounted filesystem, HDFS or an object store."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path, by default under ``TOKENIZER_DIR``. Tasks receive its content, not its path."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose a partial file."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if it is on a local or mounted filesystem."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to an uncompressed, single-row Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with creating(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def memory_map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return the arrays written by ``write_arrays`` as read-only views of the file."""
    batch = pa.ipc.open_file(open_input_file(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
