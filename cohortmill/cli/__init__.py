"""Cohort extraction, table maintenance and score analysis for cognitive-test results.

Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``, not from these options.
"""

import argparse
import logging
from collections.abc import Sequence

from cohortmill.cli import loads, queries, refresh, streams, tables
from cohortmill.cli.common import Commands, print_json
from cohortmill.plans.refresh import RefreshError


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    parser = argparse.ArgumentParser(prog="cohortmill", description=__doc__)
    registry = Commands(parser)
    for module in (refresh, tables, loads, streams, queries):
        module.register(registry)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except RefreshError as error:
        print_json(error.report.summary())
        return 1
    return 0
