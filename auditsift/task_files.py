"""File I/O for executor tasks, where Spark's readers and writers can't target specific files."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs

_BLOCK_BYTES = 8 << 20
_BUFFER_BYTES = 64 << 10


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_file(
    filesystem: fs.FileSystem,
    path: str,
    blocks: Iterable[bytes],
    modified_ns: int | None = None,
) -> None:
    """Write to a hidden temporary file, then move it to ``path``.

    Readers never see a partial file, and concurrent task attempts can't interleave their writes.
    ``modified_ns`` applies only to local filesystems; object stores set their own modification time.
    """
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        for block in blocks:
            sink.write(block)
    if modified_ns is not None and isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(modified_ns, modified_ns))
    filesystem.move(temp_path, path)


def read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's contents as bytes, or None if it doesn't exist."""
    try:
        return b"".join(read_blocks(filesystem, [path]))
    except FileNotFoundError:
        return None


def read_blocks(filesystem: fs.FileSystem, paths: Iterable[str]) -> Iterator[bytes]:
    """Yield the contents of the files in order, one block at a time."""
    for path in paths:
        with filesystem.open_input_stream(path, compression=None) as source:
            while block := source.read(_BLOCK_BYTES):
                yield block
