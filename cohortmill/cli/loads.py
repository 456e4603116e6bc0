"""Commands for landing file ingestion and incremental loads, outside the full refresh."""

from argparse import Namespace
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cli.common import Commands, print_json, get_spark_session
from cohortmill.cohorts.definition import build_decoded_cohort
from cohortmill.landing.deliveries import deduplicate_files
from cohortmill.landing.lines import read_lines
from cohortmill.landing.loading import load_leniently, load_strictly
from cohortmill.plans import partitions
from cohortmill.plans.exclusion import sole_access
from cohortmill.plans.incremental import IncrementalTable
from cohortmill.sources.csv import read_csv
from cohortmill.sources.parquet import read_parquet, write_parquet


def register(registry: Commands) -> None:
    """Register the ``load-files``, ``append`` and ``by-date`` subcommands."""
    load_parser = registry.add("load-files", _load_files)
    load_parser.add_argument("landing", help="the folder below which the CSV files lie")
    load_parser.add_argument("output")
    load_parser.add_argument(
        "--strict", action="store_true", help="quarantine malformed lines"
    )
    load_parser.add_argument(
        "--skip-repeats",
        action="store_true",
        help="leave out repeated and broken-off uploads",
    )

    append_parser = registry.add("append", _append)
    by_date_parser = registry.add("by-date", _write_by_date)
    for parser in (append_parser, by_date_parser):
        parser.add_argument("results", help="all results, as Parquet")
        parser.add_argument("degrees", help="the education lookup, as CSV")
        parser.add_argument("output")
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    append_parser.add_argument(
        "--received-before", help="by default, everything is loaded", **time_kwargs
    )
    by_date_parser.add_argument(
        "--late-since", help="rebuild only the dates of later arrivals", **time_kwargs
    )


def _load_files(arguments: Namespace) -> None:
    """Load landed CSV files into one typed Parquet table, using each file's own header."""
    lines = read_lines(get_spark_session(), arguments.landing)
    if arguments.skip_repeats:
        lines = deduplicate_files(lines)
    if arguments.strict:
        load_result = load_strictly(lines, arguments.output)
        print_json(
            {
                "loaded": load_result.accepted.count(),
                "quarantined": load_result.quarantined.count(),
            }
        )
    else:
        print_json(
            {"loaded": write_parquet(load_leniently(lines), arguments.output).count()}
        )


def _append(arguments: Namespace) -> None:
    """Append cohort results received since the last load to an incremental table."""
    table = IncrementalTable(get_spark_session(), arguments.output)
    with sole_access(table.spark, table.folder):
        load_result = table.append(_load_cohort(arguments), arguments.received_before)
    print_json(asdict(load_result) if load_result else {"rows": 0})


def _write_by_date(arguments: Namespace) -> None:
    """Write the cohort partitioned by test date, or rebuild partitions with late-arriving data."""
    cohort = _load_cohort(arguments)
    with sole_access(cohort.sparkSession, arguments.output):
        if arguments.late_since is None:
            print_json(
                {"rows": partitions.write_by_date(cohort, arguments.output).count()}
            )
            return
        late_results = partitions.filter_received_since(cohort, arguments.late_since)
        partition_stats = partitions.rebuild_affected_partitions(
            cohort, late_results, arguments.output
        )
        agg_exprs = F.sum("rows_after").alias("rows"), F.count_if("rebuilt").alias(
            "rebuilt_dates"
        )
        print_json(partition_stats.agg(*agg_exprs).first().asDict())


def _load_cohort(arguments: Namespace) -> DataFrame:
    results = read_parquet(get_spark_session(), arguments.results)
    return build_decoded_cohort(
        results, read_csv(results.sparkSession, arguments.degrees)
    )
