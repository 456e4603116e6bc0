"""Helpers for building large literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[float | str | list], element_type: str) -> Column:
    """Build an array literal from JSON, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
