"""Working folders under the shared directory that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources import storage
from cohortmill.sources.catalog import TableTarget
from cohortmill.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local mode falls back to a temporary folder. On a cluster the setting is required, because a
    local temporary folder would not be shared between nodes.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data that is deleted no later than application exit."""
    folder, cleanup = storage.make_temporary_folder(spark, get_checkpoint_root(spark))
    scope = _scratch_scope.get()
    if scope is not None:
        scope.callback(cleanup)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function when it exits.

    This stops them from accumulating in streams and other long-running applications. DataFrames
    built inside the scope must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def resolve_output_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path named after the job."""
    return output_dir or storage.join(
        get_checkpoint_root(spark), f"{job}-{uuid.uuid4().hex}"
    )


def generate_database_name() -> str:
    """Generate a unique database name so that a trial run cannot overwrite existing tables."""
    return f"cohortmill_{uuid.uuid4().hex[:12]}"


def make_unique_target(
    spark: SparkSession, table: str, warehouse: str | None = None
) -> TableTarget:
    """Return a table target in a new database, under the given warehouse or a new one."""
    return TableTarget(
        resolve_output_folder(spark, "warehouse", warehouse),
        generate_database_name(),
        table,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    The stored table survives executor loss, truncates the lineage and allows column pruning.
    """
    return write_parquet(
        df, storage.join(create_scratch_folder(df.sparkSession), "rows")
    )


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="cohortmill-")
