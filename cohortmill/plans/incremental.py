"""Incremental loading: append only new rows instead of extracting the full history every day."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.operators.columns import select_columns
from cohortmill.sources import storage
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """One appended batch. Once committed, all rows received before ``loaded_until`` are loaded.

    ``took_undated`` is true if any load so far had no cutoff, and so also included rows whose
    ``received_at`` is null or past the watermark.
    """

    load_no: int
    rows: int
    loaded_until: str | None
    took_undated: bool


_EMPTY_LOAD = Load(load_no=0, rows=0, loaded_until=None, took_undated=False)


@dataclass(frozen=True)
class IncrementalTable:
    """An append-only table with one folder per load and a progress journal alongside the data.

    A load is visible to readers only once it is committed to the journal. An interrupted load is
    safe to rerun: it reuses its number and overwrites its uncommitted files, avoiding duplicates.

    The watermark advances only to a caller-supplied ``received_before``, which asserts that the
    export is complete up to that time. Rows past the watermark are compared with those already
    loaded, so timestamp ties and clock skew lose no data. A periodic cutoff keeps that comparison
    small.
    """

    spark: SparkSession
    folder: str

    def append(
        self, df: DataFrame, received_before: datetime | None = None
    ) -> Load | None:
        """Append rows of ``df`` that are not yet loaded and arrived before ``received_before``.

        Without a cutoff, all remaining rows are loaded, including those with a null
        ``received_at``. Returns None and commits nothing if there was nothing left to load.
        """
        load = self.write_load(df, received_before)
        if load is not None:
            self._progress.append(asdict(load))
            log.info("Appended to %s: %s", self.folder, load)
        return load

    def write_load(
        self, df: DataFrame, received_before: datetime | None = None
    ) -> Load | None:
        """Write the next load's files without committing it (the first step of :meth:`append`)."""
        last_load = self._last_load()
        watermark = last_load.loaded_until
        is_in_range = F.lit(True)
        if watermark:
            if received_before and received_before <= datetime.fromisoformat(watermark):
                return None
            is_in_range = F.col("received_at").isNull() | (
                F.col("received_at") >= timestamp_ntz_literal(watermark)
            )
        if received_before:
            watermark = received_before.isoformat()
            is_in_range &= F.col("received_at") < timestamp_ntz_literal(received_before)

        batch_df = df.where(is_in_range)
        if last_load.took_undated:
            batch_df = batch_df.exceptAll(
                select_columns(self.read().where(is_in_range), batch_df.columns)
            )
        row_count = write_parquet(
            batch_df, self._load_folder(last_load.load_no + 1)
        ).count()
        if row_count == 0 and last_load.took_undated and not received_before:
            return None
        return Load(
            last_load.load_no + 1,
            row_count,
            watermark,
            last_load.took_undated or not received_before,
        )

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        return [Load(**entry) for entry in self._progress.entries()]

    def read(self) -> DataFrame:
        """Read the rows of all committed loads, each with its ``load_no``."""
        stored_df = self.spark.read.parquet(storage.join(self.folder, "rows"))
        return stored_df.where(F.col("load_no") <= self._last_load().load_no)

    @property
    def _progress(self) -> Journal:
        return Journal(self.spark, storage.join(self.folder, "progress"))

    def _last_load(self) -> Load:
        entry = self._progress.last()
        return Load(**entry) if entry else _EMPTY_LOAD

    def _load_folder(self, load_no: int) -> str:
        return storage.join(self.folder, "rows", f"load_no={load_no}")
