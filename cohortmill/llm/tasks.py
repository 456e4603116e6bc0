"""Helpers for running this package's NumPy code in Spark tasks with bounded memory and disk use."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cohortmill.session import temporary_settings
from cohortmill.sources import storage
from cohortmill.sources.workspace import get_checkpoint_root, short_lived_scratch

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The Python worker is reused, and its next task may need the memory outside of Arrow.
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must keep groups small enough to fit in memory."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Rebatch rows, ending each batch as soon as ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context, and scratch tables on exit.

    Results needed afterwards must be written to a folder chosen before entering the context.
    """
    with short_lived_scratch(), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of Arrow batches sent to Python workers for actions run in this context.

    Text data fills Spark's default 64 MiB batch, which both the JVM and the worker hold per task.
    """
    return temporary_settings(spark, _SMALL_ARROW_BATCH_CONF)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [("cohortmill", resources.files("cohortmill"))]
        while folders:
            prefix, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    folder, _ = storage.make_temporary_folder(spark, get_checkpoint_root(spark))
    path = storage.qualify_path(spark, storage.join(folder, "cohortmill-tasks.zip"))
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
