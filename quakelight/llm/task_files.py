"""Direct file I/O from tasks on shared storage, for formats that Spark has no reader or writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from quakelight.errors import ConflictError
from quakelight.sources.files import StoragePath

BUFFER_BYTES = 2**20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create a job's output directory and return its full path. Fails if it is not empty, so nothing is overwritten."""
    location = StoragePath(spark, folder)
    if location.names():
        raise ConflictError(f"{location.path} is not empty; name a new folder")
    location.make_folder()
    return location.path


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if path.startswith("/") or not colon:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential reading of its raw bytes."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=BUFFER_BYTES
    )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task leaves no partial file at ``path``, and a retry creates no duplicate.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
