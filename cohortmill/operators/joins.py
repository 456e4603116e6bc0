"""Skew-aware joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import all_of
from cohortmill.functions.names import quoted
from cohortmill.operators.sizing import SizedTable, measure_table, materialise
from cohortmill.session import get_broadcast_threshold, get_parallelism

# Keys with a frequency below 1 / MAX_HOT_KEYS are left to AQE skew join handling.
MAX_HOT_KEYS = 2_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows`` with a materialised ``lookup`` table that has few rows per join key.

    The lookup's size is measured unless already known. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise both sides are shuffled, and hot keys in ``rows`` are salted to
    spread them across tasks. Detecting hot keys requires a scan of ``rows``, or of ``keys_from``
    if a cheaper table with the same keys is provided.

    The output has the join keys first, then the other columns of ``rows``, then those of ``lookup``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if not isinstance(lookup, SizedTable):
        lookup = measure_table(lookup)
    if lookup.bytes <= get_broadcast_threshold(rows.sparkSession):
        return _equi_join(rows, F.broadcast(lookup.df), on, how, nulls_match)
    if rows.isStreaming:
        return _equi_join(rows, lookup.df.hint("merge"), on, how, nulls_match)
    row_salt, lookup_salts = _build_salt_columns(
        (rows if keys_from is None else keys_from).select(*on)
    )
    salted_df = rows.withColumn(_SALT_COLUMN, row_salt)
    replicated_lookup = lookup.df.withColumn(_SALT_COLUMN, F.explode(lookup_salts))
    return _equi_join(
        salted_df,
        replicated_lookup.hint("merge"),
        [*on, _SALT_COLUMN],
        how,
        nulls_match,
    ).drop(_SALT_COLUMN)


def summary_join(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run :func:`lookup_join` with a lookup that is expensive to compute, such as an aggregate.

    The lookup is materialised once to shared storage, and its size is measured in the process.
    """
    return lookup_join(rows, materialise(summary), on, how, nulls_match=nulls_match)


def join_summaries(
    left: DataFrame, right: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Inner-join two aggregates on their grouping keys using null-safe equality.

    Both sides have few rows per group, so no skew handling is needed.
    """
    return _equi_join(left, right, group_by, "inner", nulls_match=True)


def _build_salt_columns(keys_df: DataFrame) -> tuple[Column, Column]:
    """Build the per-row salt and the lookup's salt array. Only hot keys get multiple salts.

    The salt is derived from the input partition ID, which spreads even identical rows and is
    deterministic across task retries.
    """
    parallelism = get_parallelism(keys_df.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys_df.schema)
    )
    min_support = 1 / min(2 * parallelism, MAX_HOT_KEYS)
    hot_key_hashes = (
        keys_df.select(key_hash.alias("key")).freqItems(["key"], min_support).first()[0]
    )
    n_salts = F.when(key_hash.isin(hot_key_hashes), parallelism).otherwise(1)
    return F.spark_partition_id() % n_salts, F.sequence(F.lit(0), n_salts - 1)


def _equi_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return rows.join(lookup, list(on), how)
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = all_of(F.col(key).eqNullSafe(F.col(aliases[key])) for key in on)
    joined_df = rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
    return joined_df.select(
        *on, *(quoted(name) for name in joined_df.columns if name not in on)
    )
