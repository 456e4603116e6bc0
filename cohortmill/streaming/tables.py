"""Exactly-once Parquet streaming sinks whose write cost is proportional to the batch size."""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cohortmill.operators.columns import select_columns
from cohortmill.operators.joins import summary_join
from cohortmill.sources import storage
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import write_parquet, write_partitioned

PARTS_PER_MERGE = 8

_PART_COLUMN = "part"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that appends each batch as a new numbered part.

    A part is visible to readers only after it is committed, and replaying a committed batch does
    not write it again. Whenever ``parts_per_merge`` parts hold the same number of batches, they
    are compacted into one. Read and write amplification therefore grow only logarithmically with
    the number of batches. With ``partition_by``, each part is partitioned by that column to allow
    partition pruning.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    partition_by: str | None = None
    parts_per_merge: int = PARTS_PER_MERGE

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. Can be passed to ``foreachBatch``."""
        commit = self._commits.last()
        if commit and batch_id <= commit["batch_id"]:
            # A stateful query commits its state only as its rows are consumed.
            df.write.save(format="noop", mode="append")
        else:
            commit = self._add_part(
                df, batch_id, commit["parts"] if commit else [], batches=1
            )
        while len(commit["parts"]) >= self.parts_per_merge:
            split_index = len(commit["parts"]) - self.parts_per_merge
            retained_parts, parts_to_merge = (
                commit["parts"][:split_index],
                commit["parts"][split_index:],
            )
            batch_counts = [part["batches"] for part in parts_to_merge]
            if min(batch_counts) < max(batch_counts):
                break
            merged_df = self._rows({**commit, "parts": parts_to_merge})
            commit = self._add_part(
                merged_df, commit["batch_id"], retained_parts, sum(batch_counts)
            )

    def exists(self) -> bool:
        """Return whether anything has been committed, even an empty batch."""
        return self._commits.last() is not None

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        commit = self._commits.last()
        if commit is None:
            raise LookupError(f"no batch has been stored in {self.folder} yet")
        return self._rows(commit)

    @property
    def _commits(self) -> Journal:
        return Journal(self.spark, storage.join(self.folder, "commits"))

    def _rows(self, commit: dict) -> DataFrame:
        return self._parts(commit).drop(_PART_COLUMN)

    def _parts(self, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"]).add(_PART_COLUMN, LongType())
        base_path = storage.join(self.folder, "rows")
        part_paths = [self._part_folder(part["number"]) for part in commit["parts"]]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*part_paths)
        )

    def _part_folder(self, number: int) -> str:
        return storage.join(self.folder, "rows", f"{_PART_COLUMN}={number}")

    def _add_part(
        self, df: DataFrame, batch_id: int, kept: list[dict], batches: int
    ) -> dict:
        last_commit = self._commits.last()
        number = last_commit["parts"][-1]["number"] + 1 if last_commit else 0
        if self.partition_by:
            repartitioned_df = df.repartitionByRange(
                self.partition_by, F.xxhash64(*df.columns)
            )
            written_df = write_partitioned(
                repartitioned_df, self._part_folder(number), [self.partition_by]
            )
        else:
            written_df = write_parquet(df, self._part_folder(number))
        parts = [*kept, {"number": number, "batches": batches}]
        commit = {
            "batch_id": batch_id,
            "parts": parts,
            "schema": written_df.schema.jsonValue(),
        }
        self._commits.append(commit)
        return commit


@dataclass(frozen=True)
class UpsertTable(AppendOnlyTable):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same ``key``.

    A batch writes only the keys it changed, and readers take each key from its latest part.
    """

    key: Sequence[str]

    def start_from(self, df: DataFrame) -> None:
        """Write an initial snapshot before the first batch, unless the table already exists."""
        if not self.exists():
            self._add_part(df, batch_id=-1, kept=[], batches=1)

    def _rows(self, commit: dict) -> DataFrame:
        parts = self._parts(commit)
        latest_part_by_key = (
            parts.where(F.col(_PART_COLUMN) > commit["parts"][0]["number"])
            .groupBy(*self.key)
            .agg(F.max(_PART_COLUMN).alias("_newest"))
        )
        current_df = summary_join(
            parts, latest_part_by_key, self.key, "left", nulls_match=True
        ).where(F.col("_newest").isNull() | (F.col("_newest") == F.col(_PART_COLUMN)))
        return select_columns(current_df, parts.drop(_PART_COLUMN).columns)
