"""File I/O from within tasks, for formats Spark does not support. Paths must be full URIs that Arrow can open."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from groundtime.sources import files


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the URI of `path`, which must be missing or empty so that existing data is never overwritten."""
    if files.list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.qualify_path(spark, path).rstrip("/")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so failed or duplicate task attempts publish no partial file."""
    filesystem, dir_path = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(dir_path)
    temp_path = f"{dir_path}/_{name}.{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{dir_path}/{name}")
