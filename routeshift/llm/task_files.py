"""File I/O inside tasks through Arrow file systems, for formats that Spark has no reader or writer for."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from routeshift.workspace import list_names, qualified_uri


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of an output folder. It must be new or empty, so existing data is never overwritten."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualified_uri(spark, folder)


def part_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort by partition and are stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely fail and be retried at any point."""
    file_system, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.pending-{uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
