"""An append-only log of small JSON records on shared storage."""

from bisect import bisect
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from cohortmill.sources import storage


@dataclass(frozen=True)
class Journal:
    """A log that persists across processes, stored as JSON files numbered from 1."""

    spark: SparkSession
    folder: str
    compressed: bool = False

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry to the journal."""
        storage.write_json(
            self.spark, self._path(self._count() + 1, self.compressed), entry
        )

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return [self._read(number) for number in range(1, self._count() + 1)]

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        count = self._count()
        return self._read(count) if count else None

    def _count(self) -> int:
        """Count entries by exponential search, as a stream's journal soon gets too long to list."""
        upper_bound = 1
        while self._find(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect(
            candidates, False, key=lambda number: not self._find(number)
        )

    def _read(self, number: int) -> dict[str, Any]:
        return storage.read_json(self.spark, self._find(number))

    def _find(self, number: int) -> str | None:
        paths = (
            self._path(number, gzipped)
            for gzipped in (self.compressed, not self.compressed)
        )
        return next((path for path in paths if storage.exists(self.spark, path)), None)

    def _path(self, number: int, compressed: bool) -> str:
        suffix = storage.GZIP_SUFFIX if compressed else ""
        return storage.join(self.folder, f"{number:08d}.json{suffix}")
