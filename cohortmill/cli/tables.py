"""Maintenance commands for published tables. Those that modify a table wait for its write lock."""

from argparse import Namespace
from contextlib import ExitStack
from dataclasses import asdict

from cohortmill.cli.common import (
    Commands,
    print_json,
    get_spark_session,
    get_table_target,
)
from cohortmill.plans.compaction import SORT_ORDER, compact_table
from cohortmill.plans.corrections import merge_corrections
from cohortmill.plans.exclusion import sole_access
from cohortmill.plans.expiry import KEEP_LAST, expire_versions
from cohortmill.plans.purge import purge_withdrawn
from cohortmill.sources import catalog
from cohortmill.sources.parquet import read_parquet, write_parquet


def register(registry: Commands) -> None:
    """Register ``versions``, ``rollback``, ``expire``, ``merge``, ``purge`` and ``compact``."""
    registry.add_on_table("versions", _list_versions)
    registry.add_on_table("rollback", _rollback).add_argument("version", type=int)
    registry.add_on_table("merge", _merge).add_argument(
        "changes", help="the feed, as Parquet"
    )

    expire_parser = registry.add_on_table("expire", _expire)
    expire_parser.add_argument(
        "--keep-last", type=int, default=KEEP_LAST, help="beside the current one"
    )

    purge_parser = registry.add_on_table("purge", _purge, several=True)
    purge_parser.add_argument("withdrawals", help="the requests, as Parquet")
    purge_parser.add_argument(
        "receipts", help="a folder to replace with one receipt per participant"
    )

    compact_parser = registry.add_on_table("compact", _compact)
    compact_parser.add_argument(
        "--sort-by", nargs="+", default=SORT_ORDER, metavar="COLUMN"
    )
    compact_parser.add_argument(
        "--files", type=int, help="by default, adaptive execution decides"
    )


def _list_versions(arguments: Namespace) -> None:
    """List the published versions of a table."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    current_version = catalog.get_current_version(spark, target)
    for version in catalog.list_versions(spark, target):
        row_count = version.read(spark, target).count()
        print(
            f"{version.number}\t{row_count} rows"
            + ("\tcurrent" if version == current_version else "")
        )


def _rollback(arguments: Namespace) -> None:
    """Roll back a table to an earlier version."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    with sole_access(spark, target.folder):
        catalog.roll_back(spark, target, arguments.version)


def _expire(arguments: Namespace) -> None:
    """Expire a table's old versions and list unreferenced directories."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    with sole_access(spark, target.folder):
        print_json(asdict(expire_versions(spark, target, arguments.keep_last)))


def _merge(arguments: Namespace) -> None:
    """Merge a change feed of corrections into a results table."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    with sole_access(spark, target.folder):
        print_json(
            asdict(merge_corrections(read_parquet(spark, arguments.changes), target))
        )


def _purge(arguments: Namespace) -> None:
    """Purge withdrawn participants from tables, including all historical versions."""
    spark = get_spark_session()
    targets = {
        table: get_table_target(arguments, table) for table in sorted(arguments.table)
    }
    with ExitStack() as locks:
        for target in targets.values():
            locks.enter_context(sole_access(spark, target.folder))
        receipts = purge_withdrawn(read_parquet(spark, arguments.withdrawals), targets)
        print_json({"receipts": write_parquet(receipts, arguments.receipts).count()})


def _compact(arguments: Namespace) -> None:
    """Compact a table into evenly sized, sorted files."""
    spark = get_spark_session()
    target = get_table_target(arguments)
    with sole_access(spark, target.folder):
        print_json(
            asdict(compact_table(spark, target, arguments.sort_by, arguments.files))
        )
