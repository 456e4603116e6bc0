"""Window calculations over groups that may be far too large for one task.

A plain window sends a whole group to a single task. :func:`add_window_measures` splits large groups
into blocks of consecutive rows, runs the window within each block, and merges in a one-row summary
of the other blocks. Small groups are never split and cost the same as a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortmill.operators.joins import summary_join
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.session import get_min_block_rows, get_parallelism

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 20_000
SAMPLES_PER_BLOCK = 20

_BLOCK_COLUMN = "_block"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per block and then merged.

    ``fold`` aggregates ``value`` from the start of the group up to ``frame_end`` rows after the
    current one. ``summarise(value, position)`` reduces a block to a partial aggregate for later
    blocks, and ``merge(carried, local)`` combines that with the block-local result.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow
    backward: bool = False


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row."""
    return WindowMeasure(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: F.coalesce(a + b, a, b)
    )


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum up to and including the current row."""
    return WindowMeasure(value, F.max, lambda v, _: F.max(v), F.greatest)


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        value, F.sum, lambda v, _: F.sum(v), F.coalesce, Window.unboundedFollowing
    )


def first_value(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value up to and including the current row."""
    return WindowMeasure(
        value, lambda v: F.first(v, ignorenulls=True), _earliest, F.coalesce
    )


def previous_value(value: Column) -> WindowMeasure:
    """Return a measure for the nearest non-null value before the current row."""
    return WindowMeasure(value, _last_non_null, _latest, _prefer_local, frame_end=-1)


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the nearest non-null value after the current row."""
    return WindowMeasure(
        value, _last_non_null, _earliest, _prefer_local, frame_end=-1, backward=True
    )


def add_window_measures(
    table: DataFrame | SizedTable,
    group_by: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``group_by`` and sorted by ascending ``order``.

    ``order`` must be unique within each group. Null keys form their own group. The table is read
    more than once, so it is materialised first unless it already has been.
    """
    if not isinstance(table, SizedTable):
        table = materialise(table)
    split_exprs = _split_large_groups(table, group_by, order)
    if split_exprs is None:
        return table.df.withColumns(_build_window_columns(measures, group_by, order))

    is_split, block_id = split_exprs
    blocked_df = table.df.withColumn(_BLOCK_COLUMN, F.when(is_split, block_id))
    block_keys = [*group_by, _BLOCK_COLUMN]
    carries_df = _compute_block_carries(
        blocked_df.where(is_split), group_by, order, measures
    )
    local_df = blocked_df.withColumns(
        _build_window_columns(measures, block_keys, order)
    )
    merged_cols = {
        name: m.merge(F.col(_carry_column_name(name)), F.col(name))
        for name, m in measures.items()
    }
    return (
        summary_join(local_df, carries_df, block_keys, "left", nulls_match=True)
        .withColumns(merged_cols)
        .select(*table.df.columns, *measures)
    )


def _build_window_columns(
    measures: dict[str, WindowMeasure], group_by: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    return {
        name: measure.fold(measure.value).over(
            _build_window_spec(measure, group_by, order, measure.frame_end)
        )
        for name, measure in measures.items()
    }


def _compute_block_carries(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row per block of each split group, with the carry-over from its other blocks."""
    position = F.struct(*order)
    summaries_df = df.groupBy(*group_by, _BLOCK_COLUMN).agg(
        *(m.summarise(m.value, position).alias(name) for name, m in measures.items())
    )
    carry_cols = []
    for name, measure in measures.items():
        frame_end = (
            measure.frame_end if measure.frame_end == Window.unboundedFollowing else -1
        )
        window = _build_window_spec(measure, group_by, [_BLOCK_COLUMN], frame_end)
        carry_cols.append(
            measure.fold(F.col(name)).over(window).alias(_carry_column_name(name))
        )
    return summaries_df.select(*group_by, _BLOCK_COLUMN, *carry_cols)


def _split_large_groups(
    table: SizedTable, group_by: Sequence[str], order: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return ``(is_split, block_id)`` expressions, or None if no group needs splitting.

    Block IDs increase with ``order``. Boundaries come from a sample whose size depends on the
    cluster, not the data. They only affect load balancing: any boundaries give the same result.
    """
    spark = table.df.sparkSession
    block_count = min(BLOCKS_PER_TASK * get_parallelism(spark), MAX_BLOCKS)
    rows_per_block = max(get_min_block_rows(spark), table.rows // block_count)
    if table.rows <= rows_per_block:
        return None

    group_hash = F.xxhash64(*group_by).alias("_group")
    sort_key = F.struct(group_hash, *order)
    stride = min(SAMPLES_PER_BLOCK, rows_per_block)
    sample_df = table.df.select(sort_key.alias("key")).sample(
        stride / rows_per_block, seed=0
    )
    row_number = F.row_number().over(Window.partitionBy("key._group").orderBy("key"))
    splits = (
        sample_df.withColumn("is_cut", row_number % stride == 0)
        .where("is_cut")
        .agg(
            F.count("*").alias("size"),
            F.collect_set("key._group").alias("groups"),
            F.to_json(
                F.sort_array(F.collect_list("key")), _MICROSECOND_TIMESTAMP_OPTIONS
            ).alias("points"),
        )
        .first()
    )
    if not splits.size:
        return None
    boundaries = F.from_json(
        F.lit(splits.points),
        ArrayType(sample_df.schema[0].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return group_hash.isin(splits.groups), _bisect(boundaries, splits.size, sort_key)


def _bisect(boundaries: Column, size: int, key: Column) -> Column:
    """Count how many of the ``size`` ascending boundaries are below ``key``, by binary search."""
    steps = F.array(*(F.lit(2**bit) for bit in reversed(range(size.bit_length()))))

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) < key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _build_window_spec(
    measure: WindowMeasure,
    group_by: Sequence[str],
    order: Sequence[str],
    frame_end: int,
) -> WindowSpec:
    direction = F.desc if measure.backward else F.asc
    window = Window.partitionBy(*group_by).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _earliest(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def _latest(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


def _prefer_local(carried: Column, local: Column) -> Column:
    return F.coalesce(local, carried)
