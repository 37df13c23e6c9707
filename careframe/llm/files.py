"""Stream binary files to and from shared storage inside a Spark task."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from careframe.sources.storage import exists, qualify_path


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that tasks use for ``folder``, which must not exist yet."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists; name a new folder")
    return qualify_path(spark, folder)


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` on success.

    A failed attempt leaves at most a hidden file, and a retry writes to the same final path.
    """
    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, None)


def open_seekable_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
