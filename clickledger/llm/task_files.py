"""Streaming binary file I/O between Spark tasks and shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from clickledger.files import Location


def create_output_dir(spark: SparkSession, path: str) -> Location:
    """Create an output directory and return its fully qualified location. Raise if non-empty."""
    output_dir = Location(spark, Location(spark, path).address())
    if output_dir.names():
        raise FileExistsError(path)
    output_dir.make_folder()
    return output_dir


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves a hidden temporary file, and a retried task overwrites its own output.
    """
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
