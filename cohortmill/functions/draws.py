"""Deterministic random draws derived from a seed and a row's values.

Unlike ``rand()``, they do not depend on partitioning or row order. They are therefore reproducible
when a task is retried after executor loss, or when a job is rerun on rewritten files.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform(*key: Column | int | str) -> Column:
    """Draw uniformly from the open interval (0, 1) by hashing the key's columns and constants."""
    bits = F.shiftrightunsigned(F.xxhash64(*map(F.lit, key)), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def exponential(*key: Column | int | str) -> Column:
    """Draw from the exponential distribution with mean 1."""
    return -F.log(uniform(*key))


def normal(*key: Column | int | str) -> Column:
    """Draw from the standard normal distribution (Box and Muller, 1958)."""
    radius = F.sqrt(2 * exponential(*key, "radius"))
    return radius * F.cos(2 * math.pi * uniform(*key, "angle"))


def gamma_attempt(shape: Column, *key: Column | int | str) -> Column:
    """Run one round of gamma rejection sampling for ``shape >= 1`` (Marsaglia and Tsang, 2000).

    At most 5% of attempts are rejected and return null; accepted draws are exact.
    """
    offset = shape - 1 / 3
    z = normal(*key)
    cube = F.pow(1 + z / F.sqrt(9 * offset), 3)
    accepted = F.log(uniform(*key, "accept")) < z * z / 2 + offset * (
        1 - cube + F.log(cube)
    )
    return F.when(accepted, offset * cube)
