"""Helpers to read a landing folder as a stream and to start and await streaming queries."""

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortmill.functions.logic import is_true
from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.session import temporary_settings
from cohortmill.sources import storage
from cohortmill.sources.csv import CSV_DIALECT
from cohortmill.sources.parquet import COMPRESSION
from cohortmill.sources.workspace import create_scratch_folder, short_lived_scratch

log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 64 * 1024**3

_POLL_SECONDS = 1
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so keep it on disk and use changelog checkpointing. Row count tracking is
# disabled because it costs a read before every write.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a landing folder as a file stream with an explicit schema.

    A backlog is processed in batches of ``max_batch_bytes``. A CSV file whose header does not
    match the schema fails the stream instead of loading values into the wrong columns.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT)
    return reader.load(folder, format=file_format)


def start_append_stream(
    df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending a stream to ``<folder>/rows`` as Parquet, resuming from any checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the available data and terminates.
    """
    writer = _build_checkpointed_writer(df, folder, interval).option(
        "compression", COMPRESSION
    )
    return writer.start(storage.join(folder, "rows"), format="parquet")


def start_update_stream(
    df: DataFrame, write_batch: BatchWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`start_append_stream`, but pass new and updated rows to ``write_batch``.

    Scratch tables are deleted after each batch. State is kept in RocksDB unless the session
    configures a state store provider.
    """
    spark = df.sparkSession
    writer = _build_checkpointed_writer(df, folder, interval).outputMode("update")
    with temporary_settings(
        spark,
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONF,
    ):
        return writer.foreachBatch(short_lived_scratch()(write_batch)).start()


def await_observed_counts(query: StreamingQuery) -> Counter[str]:
    """Wait for a query to terminate and return its observed metrics summed across batches."""
    progress_by_batch = {}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        # Spark retains only recent progress updates, so collect them while the query runs.
        progress_by_batch.update(
            {p.batchId: p for p in query.recentProgress if p.numInputRows}
        )
    counts = Counter(batches=len(progress_by_batch))
    for progress in progress_by_batch.values():
        for metrics in progress.observedMetrics.values():
            counts.update(metrics.asDict())
    log.info("Stream %s ended: %s", query.id, dict(counts))
    return counts


@short_lived_scratch()
def replay(
    table: DataFrame, arrival: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> Counter[str]:
    """Replay an entire stored table through a streaming job, as in a backfill.

    Rows are split into two chunks at the midpoint of the ``arrival`` column's time range. The job
    terminates after the first chunk and restarts from its checkpoint for the second.
    """
    spark = table.sparkSession
    landing_dir = create_scratch_folder(spark)
    min_time, max_time = table.agg(F.min(arrival), F.max(arrival)).first()
    is_early = F.lit(False)
    if min_time is not None:
        is_early = is_true(
            F.col(arrival) < timestamp_ntz_literal(min_time + (max_time - min_time) / 2)
        )
    counts = Counter()
    for chunk_df in (table.where(is_early), table.where(~is_early)):
        chunk_df.write.parquet(landing_dir, mode="append")
        counts.update(
            await_observed_counts(
                start_job(read_landing_stream(spark, landing_dir, table.schema))
            )
        )
    return counts


def _build_checkpointed_writer(
    df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = storage.join(folder, "checkpoint")
    return df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_dir
    )
