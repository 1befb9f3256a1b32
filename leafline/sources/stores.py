"""PyArrow file I/O for executor tasks and for files that Spark's readers ignore."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, host = urlsplit(location)[:2]
    path = location.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def list_files(directory: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return file info keyed by relative path, including hidden files.

    The result is empty if the directory does not exist.
    """
    arrow_fs, path = resolve_filesystem(directory)
    entries = arrow_fs.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {
        posixpath.relpath(entry.path, path): entry for entry in entries if entry.is_file
    }


def open_stream(location: str) -> pa.NativeFile:
    """Open a file as a buffered binary stream for sequential reading."""
    arrow_fs, path = resolve_filesystem(location)
    return arrow_fs.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``location`` on success, so retries are safe."""
    arrow_fs, path = resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    arrow_fs.create_dir(parent_dir)
    tmp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with arrow_fs.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    arrow_fs.move(tmp_path, path)
