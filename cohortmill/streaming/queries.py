"""Entry points that replay stored tables through the streaming jobs.

Each function takes a session and a folder of ``<name>.parquet`` tables. It stops and restarts the
job partway through the replay, then returns the final output. The job writes to ``output_dir``,
which must be new or empty, or to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.scores.catalogue import load_results_and_catalogue
from cohortmill.sources import storage
from cohortmill.sources.parquet import load_table, load_tables
from cohortmill.sources.workspace import resolve_output_folder
from cohortmill.streaming import cohort, intake, sessions, sittings
from cohortmill.streaming.runs import replay


def stream_cohort_etl(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the decoded cohort, appending rows exactly once as result files arrive."""
    results, degrees = load_tables(spark, tables_dir, "battery", "degrees")
    folder = _resolve_new_output_folder(spark, "cohort-stream", output_dir)
    replay(
        results,
        "received_at",
        lambda stream: cohort.start_extract(stream, degrees, folder),
    )
    return cohort.read_extract(spark, folder)


def stream_cohort_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stream of corrections and return the updated cohort."""
    changes, *tables = load_tables(
        spark, tables_dir, "battery_changes", "battery", "degrees"
    )
    folder = _resolve_new_output_folder(spark, "corrected-cohort", output_dir)
    replay(
        changes,
        "changed_at",
        lambda stream: cohort.start_corrections(stream, *tables, folder),
    )
    return cohort.read_corrected_cohort(spark, folder)


def stream_daily_intake(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count results and cohort matches by day and country, updating as late results arrive."""
    results = load_table(spark, tables_dir, "battery")
    folder = _resolve_new_output_folder(spark, "daily-intake", output_dir)
    replay(
        results, "received_at", lambda stream: intake.start_daily_intake(stream, folder)
    )
    return intake.read_daily_intake(spark, folder)


def stream_distinct_results(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming results, keeping rescored versions."""
    results = load_table(spark, tables_dir, "battery")
    folder = _resolve_new_output_folder(spark, "distinct-results", output_dir)
    replay(
        results,
        "received_at",
        lambda stream: intake.start_distinct_results(stream, folder),
    )
    return intake.read_distinct_results(spark, folder)


def stream_completed_sittings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sitting's core subtest progress, writing one notice when it completes."""
    results, catalogue = load_results_and_catalogue(spark, tables_dir)
    folder = _resolve_new_output_folder(spark, "completed-sittings", output_dir)
    replay(
        results.select(*sittings.INPUT_COLUMNS, "received_at"),
        "received_at",
        lambda stream: sittings.start_completed_sittings(stream, catalogue, folder),
    )
    return sittings.read_sittings(spark, folder)


def stream_testing_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's testing activity to reveal retakes and shared logins."""
    results = load_table(spark, tables_dir, "battery").select(
        *sessions.INPUT_COLUMNS, "received_at"
    )
    folder = _resolve_new_output_folder(spark, "testing-sessions", output_dir)
    replay(
        results,
        "received_at",
        lambda stream: sessions.start_testing_sessions(stream, folder),
    )
    return sessions.read_sessions(spark, folder)


def _resolve_new_output_folder(
    spark: SparkSession, job: str, chosen: str | None
) -> str:
    folder = resolve_output_folder(spark, job, chosen)
    if storage.list_folder(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; a second replay would count every row twice"
        )
    return folder
