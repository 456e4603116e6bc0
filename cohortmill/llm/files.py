"""Task-side file I/O for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm.tasks import Batches
from cohortmill.sources import storage

BUFFERED_FILE_BYTES = 64 * 2**20

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's qualified URI, raising ``FileExistsError`` if it is not empty."""
    if storage.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return storage.qualify_path(spark, folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and output stream of the current task's single output file.

    Data is written to a temporary file and renamed on success. Every attempt of a task uses the
    same final name, so failures and retries leave no partial or duplicate output files.
    """
    name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(temp_path)
    try:
        with stream:
            yield name, stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


def scan_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    buffered_bytes: int = BUFFERED_FILE_BYTES,
) -> DataFrame:
    """Return one row per matching file, for use with :func:`open_files`.

    Spark loads files of up to ``buffered_bytes``. Larger files are streamed by the task.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    small_df = files_df.where(F.col("length") <= buffered_bytes).select(
        "path", "content"
    )
    large_df = files_df.where(F.col("length") > buffered_bytes).select("path")
    return small_df.unionByName(large_df, allowMissingColumns=True)


def open_files(batches: Batches) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and input stream of each file in this task's :func:`scan_files` partition."""
    for batch in batches:
        for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            if content.is_valid:
                stream = pa.BufferReader(content.as_buffer())
            else:
                file_system, path = resolve_filesystem(uri)
                stream = file_system.open_input_stream(
                    path, compression=None, buffer_size=2**20
                )
            with stream:
                yield uri.rpartition("/")[2], stream
