"""What all commands share: registration, the session, naming a table and printing a report."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from cohortmill.sources.catalog import TableTarget


class Commands:
    """The subcommands of a parser. Each is a function whose docstring is its help text."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, name: str, run: Callable[[Namespace], None]) -> ArgumentParser:
        """Register a command, and return its parser for adding arguments."""
        parser = self._subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run)
        return parser

    def add_on_table(
        self, name: str, run: Callable[[Namespace], None], several: bool = False
    ) -> ArgumentParser:
        """Register a command with the options that name one published table, or several."""
        parser = self.add(name, run)
        parser.add_argument(
            "--warehouse", required=True, help="the folder above the databases"
        )
        parser.add_argument("--database", required=True)
        parser.add_argument(
            "--table", required=True, action="append" if several else "store"
        )
        parser.add_argument(
            "--catalog", help="a catalog that is configured on the session"
        )
        parser.add_argument(
            "--provider", default="parquet", help="that catalog's table format"
        )
        return parser


def table_target(arguments: Namespace, table: str | None = None) -> TableTarget:
    """The table that the options name, or another in the same database."""
    return TableTarget(
        warehouse=arguments.warehouse,
        database=arguments.database,
        table=table or arguments.table,
        catalog=arguments.catalog,
        provider=arguments.provider,
    )


def session() -> SparkSession:
    """The running session, or a new one with the cluster's settings."""
    return SparkSession.builder.getOrCreate()


def print_json(content: Any) -> None:
    """Print a report for a scheduler or a person to read."""
    print(json.dumps(content, indent=2, default=str))
