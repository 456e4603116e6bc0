"""Commands for the daily refresh and its extract and publish stages."""

from argparse import Namespace
from dataclasses import asdict, replace

from cohortmill.cli.common import (
    Commands,
    print_json,
    get_spark_session,
    get_table_target,
)
from cohortmill.plans.exclusion import sole_access
from cohortmill.plans.extract import run_extract
from cohortmill.plans.publish import run_publish
from cohortmill.plans.refresh import (
    ENVIRONMENTS,
    RefreshConfig,
    load_run_history,
    run_refresh,
)
from cohortmill.sources.csv import CsvSource

_LOCATION_OPTIONS = (
    "source_root",
    "destination_root",
    "results_file",
    "degrees_file",
    "output_prefix",
    "database",
    "table",
    "catalog",
    "provider",
)


def register(registry: Commands) -> None:
    """Register the ``refresh``, ``runs``, ``extract`` and ``publish`` subcommands."""
    refresh_parser = registry.add("refresh", _refresh)
    runs_parser = registry.add("runs", _list_runs)
    for parser in (refresh_parser, runs_parser):
        parser.add_argument(
            "base", help="the URI under which each environment has its folders"
        )
        parser.add_argument(
            "--environment", choices=ENVIRONMENTS, default=ENVIRONMENTS[0]
        )
        for name in _LOCATION_OPTIONS:
            parser.add_argument(
                "--" + name.replace("_", "-"), help="in place of the default"
            )
    refresh_parser.add_argument(
        "--min-percent",
        type=int,
        help="refuse a cohort below this share of the table's rows",
    )

    extract_parser = registry.add("extract", _extract)
    for name in ("results_file", "degrees_file", "output"):
        extract_parser.add_argument(name)
    for ingest_parser in (refresh_parser, extract_parser):
        ingest_parser.add_argument(
            "--schema", help="the results' types as DDL; saves inferring them"
        )
        ingest_parser.add_argument(
            "--csv-option",
            action="append",
            nargs=2,
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of Spark's CSV reader for the results, such as: nanValue nan",
        )

    registry.add_on_table("publish", _publish).add_argument("folder")


def _refresh(arguments: Namespace) -> None:
    """Extract the cohort and publish it."""
    config = _build_config(arguments)
    source = _build_csv_source(config.results_file, arguments)
    config = replace(config, results_file=source, min_percent=arguments.min_percent)
    print_json(run_refresh(get_spark_session(), config).summary())


def _list_runs(arguments: Namespace) -> None:
    """List previous refresh runs with their status and counts."""
    print_json(load_run_history(get_spark_session(), _build_config(arguments)))


def _extract(arguments: Namespace) -> None:
    """Extract the decoded cohort from a CSV export and write it as Parquet."""
    spark = get_spark_session()
    source = _build_csv_source(arguments.results_file, arguments)
    with sole_access(spark, arguments.output):
        print_json(
            asdict(run_extract(spark, source, arguments.degrees_file, arguments.output))
        )


def _publish(arguments: Namespace) -> None:
    """Create or replace a table from Parquet files, and print its row count and ten sample rows."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    with sole_access(spark, target.folder):
        report = run_publish(spark, arguments.folder, target)
    print_json({**vars(report), "sample": [row.asDict() for row in report.sample]})


def _build_csv_source(path: str, arguments: Namespace) -> CsvSource:
    return CsvSource(path, arguments.schema, dict(arguments.csv_option))


def _build_config(arguments: Namespace) -> RefreshConfig:
    overrides = {
        name: value for name in _LOCATION_OPTIONS if (value := getattr(arguments, name))
    }
    return RefreshConfig.for_environment(
        arguments.environment, arguments.base, **overrides
    )
