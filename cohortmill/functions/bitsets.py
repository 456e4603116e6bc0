"""Bitsets stored as arrays of 64-bit words.

A bitset has a fixed width, so the union over a group is a regular hash aggregation with map-side
combine, regardless of the group's size.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.constants import constant_array
from cohortmill.functions.logic import sum_of

# Leave the sign bit unused so that summing bits cannot overflow.
_WORD_BITS = 63
_GROUP_BITS = 9


def from_flags(flags: Sequence[Column]) -> Column:
    """Build a bitset with a bit set for each true flag."""
    return from_words(
        sum_of(
            F.when(flag, 1 << bit).otherwise(0).cast("long")
            for bit, flag in enumerate(word)
        )
        for word in _chunk_by_word(flags)
    )


def from_words(words: Iterable[Column]) -> Column:
    """Build a bitset from its words, least significant first."""
    return F.array(*words).cast("array<bigint>")


def constant_words(flags: Sequence[bool]) -> list[int]:
    """Pack Python booleans into bitset words."""
    return [
        sum(flag << bit for bit, flag in enumerate(word))
        for word in _chunk_by_word(flags)
    ]


def union(bitset: Column, num_bits: int) -> Column:
    """Aggregate function: return the union of bitsets that are ``num_bits`` wide."""
    return from_words(
        F.bit_or(F.get(bitset, i)) for i in range(math.ceil(num_bits / _WORD_BITS))
    )


def contains(bitset: Column, position: Column | int) -> Column:
    """Check whether the bit at a 0-based position is set."""
    position = F.lit(position)
    word = F.get(bitset, F.floor(position / _WORD_BITS).cast("int"))
    return F.getbit(word, position % _WORD_BITS) == 1


def explode_members(
    df: DataFrame, bitset_col: str, num_bits: int, position_col: str
) -> DataFrame:
    """Explode a ``num_bits``-wide bitset into one row per set bit, indexed in ``position_col``.

    The bitset is decoded in small chunks, using a lookup table of the set bits in each pattern.
    """
    patterns = range(2**_GROUP_BITS)
    set_bits = [
        [bit for bit in range(_GROUP_BITS) if pattern >> bit & 1]
        for pattern in patterns
    ]
    chunks = (
        F.shiftright(F.get(bitset_col, start // _WORD_BITS), start % _WORD_BITS)
        % len(patterns)
        for start in range(0, num_bits, _GROUP_BITS)
    )
    return (
        df.select(
            "*",
            F.posexplode(F.array(*chunks).cast("array<int>")).alias("_group", "_bits"),
        )
        .withColumn(
            position_col,
            F.explode(F.get(constant_array(set_bits, "array<int>"), "_bits")),
        )
        .withColumn(position_col, F.col("_group") * _GROUP_BITS + F.col(position_col))
        .drop("_group", "_bits")
    )


def _chunk_by_word(flags: Sequence) -> list[Sequence]:
    return [
        flags[start : start + _WORD_BITS] for start in range(0, len(flags), _WORD_BITS)
    ]
