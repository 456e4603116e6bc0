"""Helpers for small metadata files on any Hadoop-compatible file system.

Data always goes through Spark's readers and writers. This module handles control files, such as
version records and markers, that are too small to justify a Spark job.
"""

import gzip
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

GZIP_SUFFIX = ".gz"


def join(base: str, *parts: str) -> str:
    """Append relative parts to a path or URI."""
    return "/".join([base.rstrip("/"), *(part.strip("/") for part in parts)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> dict[str, float]:
    """Map each name in a folder to its modification time in seconds; empty for a missing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in file_system.listStatus(hadoop_path)
    }


def get_folder_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a folder's file count and total size in bytes, including subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(
        gzip.decompress(content) if path.endswith(GZIP_SUFFIX) else content
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Never overwrites an existing file.

    The file is gzip-compressed if ``path`` ends in ``.gz``.
    """
    payload = json.dumps(content, indent=1).encode()
    write_bytes(
        spark, path, gzip.compress(payload) if path.endswith(GZIP_SUFFIX) else payload
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Never overwrites an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    folder = path.rpartition("/")[0]
    _, temp_path = _resolve_hadoop_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def make_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder and return its name and a function that deletes it."""
    name = uuid.uuid4().hex
    file_system, hadoop_path = _resolve_hadoop_path(spark, join(parent, name))
    file_system.mkdirs(hadoop_path)
    return name, lambda: file_system.delete(hadoop_path, True)


def make_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder that is deleted when the Spark application ends.

    Returns its path and a function that deletes it early.
    """
    path = join(parent, f"scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


@contextmanager
def marker_file(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, Callable[[], None]]]:
    """Create a uniquely named empty file in ``folder`` for the duration of a ``with`` block.

    Yields the file name and a function that refreshes its modification time.
    """
    name = uuid.uuid4().hex
    file_system, hadoop_path = _resolve_hadoop_path(spark, join(folder, name))

    def touch() -> None:
        file_system.create(hadoop_path, True).close()

    touch()
    try:
        yield name, touch
    finally:
        file_system.delete(hadoop_path, False)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by a catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
