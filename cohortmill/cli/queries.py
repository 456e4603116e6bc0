"""Commands that list the queries and run one by its name."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortmill.cli.common import Commands, session
from cohortmill.cohorts import queries as cohorts
from cohortmill.estimates import queries as estimates
from cohortmill.landing import queries as landing
from cohortmill.models import queries as models
from cohortmill.plans import queries as plans
from cohortmill.quality import queries as quality
from cohortmill.scores import queries as scores
from cohortmill.sources.parquet import write_parquet
from cohortmill.streaming import queries as streaming

_QUERY_MODULES = (
    plans,
    landing,
    quality,
    cohorts,
    scores,
    estimates,
    models,
    streaming,
)


def register(commands: Commands) -> None:
    """Add ``list`` and ``query``."""
    commands.add("list", _list)
    query = commands.add("query", _query)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument(
        "tables_dir", help="the folder that holds the tables as <name>.parquet"
    )
    query.add_argument(
        "--output", help="a folder to replace with the whole result, as Parquet"
    )


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by its name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_: Namespace) -> None:
    """List the queries."""
    for name, function in named_queries().items():
        print(f"{name:27}{inspect.getdoc(function).splitlines()[0]}")


def _query(arguments: Namespace) -> None:
    """Run a query on a folder of tables, and store its result or show the first rows."""
    result = named_queries()[arguments.name](session(), arguments.tables_dir)
    if arguments.output:
        write_parquet(result, arguments.output)
    else:
        result.show()
