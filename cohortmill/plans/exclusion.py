"""Lease-based locking that prevents concurrent runs of a stage from writing to the same path."""

import logging
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from time import sleep

from pyspark.sql import SparkSession

from cohortmill.sources import storage

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0
RENEWALS_PER_LEASE = 6

# Retry a locked stage three times, with exponential backoff starting at one minute.
MAX_RETRIES = 3
INITIAL_BACKOFF_SECONDS = 60.0


class StageLockedError(RuntimeError):
    """Raised when another run of the same stage holds the lease."""


@contextmanager
def lease(
    spark: SparkSession, path: str, seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Lock a folder for the duration of a ``with`` block, or raise :class:`StageLockedError`.

    Each run writes its own marker file before checking for others, so if two runs start together
    at least one detects the other. A heartbeat thread renews the marker. If the process is killed,
    its marker expires after ``seconds`` and needs no cleanup.
    """
    with storage.marker_file(spark, lock_folder(path)) as (marker_name, renew):
        markers = storage.list_folder(spark, lock_folder(path))
        now = markers.pop(marker_name)
        if any(now - renewed_at < seconds for renewed_at in markers.values()):
            raise StageLockedError(f"another run holds {path}")

        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(seconds / RENEWALS_PER_LEASE):
                try:
                    renew()
                except Exception:
                    log.warning("Could not renew the lease on %s", path, exc_info=True)

        heartbeat_thread = threading.Thread(
            target=run_heartbeat, name="lease-renewal", daemon=True
        )
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


@contextmanager
def sole_access(
    spark: SparkSession, path: str, first_wait: float = INITIAL_BACKOFF_SECONDS
) -> Iterator[None]:
    """Hold the lease on a path, retrying acquisition with backoff. The body is never retried."""
    with ExitStack() as stack:
        for attempt in range(MAX_RETRIES + 1):
            try:
                stack.enter_context(lease(spark, path))
                break
            except StageLockedError as exc:
                if attempt == MAX_RETRIES:
                    raise
                backoff_seconds = first_wait * 2**attempt
                log.warning("%s; trying again in %g seconds", exc, backoff_seconds)
                sleep(backoff_seconds)
        yield


def lock_folder(path: str) -> str:
    """Return the marker folder for a path, located outside it so markers survive an overwrite."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_leases/{name}"
