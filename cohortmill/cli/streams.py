"""Commands to run a streaming job on a landing directory and export a snapshot of its table."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.cli.common import Commands, print_json, get_spark_session
from cohortmill.scores.catalogue import Catalogue
from cohortmill.sources.parquet import load_table, write_parquet
from cohortmill.streaming import cohort, intake, runs, sessions, sittings


@dataclass(frozen=True)
class _JobSpec:
    """A streaming job's start and read functions, lookup tables and source (landing) table."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    lookups: tuple[str, ...] = ()
    landing: str = "battery"


_JOBS = {
    "cohort": _JobSpec(cohort.start_extract, cohort.read_extract, ("degrees",)),
    "corrections": _JobSpec(
        cohort.start_corrections,
        cohort.read_corrected_cohort,
        lookups=("battery", "degrees"),
        landing="battery_changes",
    ),
    "intake": _JobSpec(intake.start_daily_intake, intake.read_daily_intake),
    "distinct": _JobSpec(intake.start_distinct_results, intake.read_distinct_results),
    "sittings": _JobSpec(
        sittings.start_completed_sittings, sittings.read_sittings, ("subtests",)
    ),
    "sessions": _JobSpec(sessions.start_testing_sessions, sessions.read_sessions),
}


def register(registry: Commands) -> None:
    """Register the ``stream`` and ``snapshot`` subcommands."""
    stream_parser = registry.add("stream", _run_stream)
    snapshot_parser = registry.add("snapshot", _export_snapshot)
    for parser in (stream_parser, snapshot_parser):
        parser.add_argument("job", choices=_JOBS)
        parser.add_argument(
            "folder", help="where the job keeps its rows and its progress"
        )
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    stream_parser.add_argument(
        "--tables",
        required=True,
        help="the folder of tables that give the schema and the lookups",
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    stream_parser.add_argument(
        "--every", help='keep running, with batches as often as "1 minute"'
    )
    snapshot_parser.add_argument(
        "output", help="a folder to replace with the rows, as plain Parquet"
    )


def _run_stream(arguments: Namespace) -> None:
    """Run a streaming job from its checkpoint, until the backlog is processed or indefinitely."""
    spark = get_spark_session()
    job = _JOBS[arguments.job]
    schema = load_table(spark, arguments.tables, job.landing).schema
    stream_df = runs.read_landing_stream(
        spark, arguments.landing, schema, arguments.format
    )
    lookups = [_load_lookup(spark, arguments.tables, name) for name in job.lookups]
    query = job.start(stream_df, *lookups, arguments.folder, interval=arguments.every)
    print_json(runs.await_observed_counts(query))


def _export_snapshot(arguments: Namespace) -> None:
    """Export a snapshot of a streaming job's table as plain Parquet for external consumers."""
    snapshot_df = _JOBS[arguments.job].read(get_spark_session(), arguments.folder)
    print_json({"rows": write_parquet(snapshot_df, arguments.output).count()})


def _load_lookup(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame | Catalogue:
    table = load_table(spark, tables_dir, name)
    return Catalogue.from_table(table) if name == "subtests" else table
