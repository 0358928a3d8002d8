"""Skew-tolerant running totals, maxima and lagged values over ordered groups of any size.

A window function sorts each group in one task, which fails when the data is heavily skewed towards
one model, feature or shared patient id. This module range-partitions the rows into blocks at
sampled boundaries. Each block of a split group gets one *offset row*, which summarises the group's
other blocks, and the window then runs within each block. The result matches a plain window
regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    from_json,
    get,
    inline,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from riskloom.functions.scalars import all_of, null_to_false
from riskloom.staging import (
    Counted,
    rows_per_task,
    checkpoint_and_count,
    get_shuffle_parallelism,
)

MAX_BLOCKS = 32_768

# Sampled boundaries are unevenly spaced, so target blocks several times smaller than the per-task row limit.
_BLOCKS_PER_TASK = 4


class WindowMeasure(NamedTuple):
    """A window aggregate from the start of a group to ``frame_end``, relative to the current row."""

    value: Column
    fold: Callable[[Column], Column]
    frame_end: int = Window.currentRow
    # For order-dependent measures: the aggregate that selects a block's value by sort key.
    pick: Callable[[Column, Column], Column] | None = None


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row."""
    return WindowMeasure(value, F.sum)


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum up to and including the current row."""
    return WindowMeasure(value, F.max)


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(value, F.sum, Window.unboundedFollowing)


def earliest(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value up to and including the current row."""
    return WindowMeasure(
        value, lambda column: first(column, ignorenulls=True), pick=min_by
    )


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(
        value, lambda column: last(column, ignorenulls=True), pick=max_by
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return latest(value)._replace(frame_end=-1)


def with_running_aggregates(
    source: DataFrame | Counted,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the named measures, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    The ``order_by`` columns must be numeric, string or boolean, and must break ties within a group
    wherever row order affects the result. A plain DataFrame is checkpointed first to get its row count.
    """
    counted = source if isinstance(source, Counted) else checkpoint_and_count(source)
    if not counted.fits_one_task():
        return with_running_aggregates_by_block(
            counted.rows, counted, keys, order_by, **measures
        )
    df, sort_cols = _with_measure_and_sort_columns(counted.rows, order_by, measures)
    return _apply_window_measures(
        df, Window.partitionBy(*keys).orderBy(*sort_cols), measures
    ).drop(*sort_cols)


def with_running_aggregates_by_group(
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like `with_running_aggregates`, for groups that are known to be small.

    Input that is already partitioned by ``keys`` is not shuffled.
    """
    df, sort_cols = _with_measure_and_sort_columns(source, order_by, measures)
    return _apply_window_measures(
        df, Window.partitionBy(*keys).orderBy(*sort_cols), measures
    ).drop(*sort_cols)


def with_running_aggregates_by_block(
    source: DataFrame,
    projection: Counted,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like `with_running_aggregates`, for rows that are too wide to checkpoint or to sort by whole groups.

    ``projection`` has the same rows with only the columns used by the keys, ordering and measures.
    Block boundaries and offsets are computed from it, so ``source`` is read and shuffled only once.
    """
    keys = list(keys)
    df, sort_cols = _with_measure_and_sort_columns(source, order_by, measures)
    projected, _ = _with_measure_and_sort_columns(projection.rows, order_by, measures)
    boundaries = _RangeBoundaries(projected, keys, sort_cols, projection.size)
    split_groups = boundaries.with_block(boundaries.cut_groups(projected))
    offsets = _compute_block_offsets(
        split_groups, keys, sort_cols, measures
    ).withColumn("_is_data", lit(False))
    data = boundaries.with_block(df).withColumn("_is_data", lit(True))
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_data", *sort_cols)
    aggregated = _apply_window_measures(
        data.unionByName(offsets, allowMissingColumns=True), block_window, measures
    )
    return aggregated.filter("_is_data").drop("_block", "_is_data", *sort_cols)


def with_blocks(source: Counted, order_by: Sequence[str]) -> DataFrame:
    """Add a ``block`` id that increases with ``order_by`` and splits the rows into ranges one task can sort."""
    if source.fits_one_task():
        return source.rows.withColumn("block", lit(0))
    boundaries = _RangeBoundaries(source.rows, [], list(order_by), source.size)
    return boundaries.with_block(source.rows).withColumnRenamed("_block", "block")


def _with_measure_and_sort_columns(
    df: DataFrame, order_by: Sequence[Column | str], measures: dict[str, WindowMeasure]
) -> tuple[DataFrame, list[str]]:
    """Add a column for each measure's input and each sort key; return the DataFrame and sort column names."""
    sort_exprs = {
        f"_order_{i}": col(column) if isinstance(column, str) else column
        for i, column in enumerate(order_by)
    }
    values = {name: measure.value for name, measure in measures.items()}
    return df.withColumns({**sort_exprs, **values}), list(sort_exprs)


def _apply_window_measures(
    df: DataFrame, window: WindowSpec, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return df.withColumns(
        {
            name: measure.fold(col(name)).over(
                _cumulative_frame(window, measure.frame_end)
            )
            for name, measure in measures.items()
        }
    )


class _RangeBoundaries:
    """Range partition boundaries taken from a bounded sample of the group and sort keys.

    They are embedded in query plans as literals, so every branch and retry uses the same boundaries.
    """

    def __init__(self, df: DataFrame, keys: list[str], sort_cols: list[str], size: int):
        self._keys = keys
        self._position = struct(*keys, *sort_cols)
        num_tasks = max(
            size / rows_per_task(df.sparkSession),
            get_shuffle_parallelism(df.sparkSession),
        )
        num_blocks = min(MAX_BLOCKS, _BLOCKS_PER_TASK * num_tasks)
        sample = df.select(self._position.alias("position")).sample(
            num_blocks / max(size, num_blocks), seed=0
        )
        sorted_sample = (
            sample.orderBy("position").limit(2 * MAX_BLOCKS).select(to_json("position"))
        )
        self._as_json = [boundary for (boundary,) in sorted_sample.collect()]
        self._type = ArrayType(sample.schema["position"].dataType)

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of boundaries at or before the row, by binary search (one bit per step)."""
        block = col("_block")
        df = df.withColumns({"_position": self._position, "_block": lit(0)})
        for bit in reversed(range(len(self._as_json).bit_length())):
            midpoints = self._constant(self._as_json[(1 << bit) - 1 :: 2 << bit])
            in_upper_half = null_to_false(get(midpoints, block) <= col("_position"))
            df = df.withColumn("_block", 2 * block + in_upper_half.cast("int"))
        return df.drop("_position")

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that contain a boundary. Every other group falls within one block."""
        if not self._keys:
            return df
        boundaries = df.sparkSession.range(1).select(
            inline(self._constant(self._as_json))
        )
        join_condition = all_of(
            df[key].eqNullSafe(boundaries[key]) for key in self._keys
        )
        return df.join(broadcast(boundaries), join_condition, "left_semi")

    def _constant(self, boundaries: list[str]) -> Column:
        return from_json(lit(f"[{','.join(boundaries)}]"), self._type)


def _compute_block_offsets(
    df: DataFrame,
    keys: list[str],
    sort_cols: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one offset row per group and block, holding the contribution of the group's other blocks."""
    group_window = Window.partitionBy(*keys).orderBy("_block")
    block_aggs, offsets = [], {}
    for name, measure in measures.items():
        value = col(name)
        if measure.pick:
            block_agg = measure.pick(value, when(value.isNotNull(), struct(*sort_cols)))
        else:
            block_agg = measure.fold(value)
        block_aggs.append(block_agg.alias(name))
        if measure.frame_end == Window.unboundedFollowing:
            group_total = F.sum(value).over(
                _cumulative_frame(group_window, measure.frame_end)
            )
            offsets[name] = group_total - coalesce(value, lit(0))
        else:
            offsets[name] = measure.fold(value).over(
                _cumulative_frame(group_window, -1)
            )
    return df.groupBy(*keys, "_block").agg(*block_aggs).withColumns(offsets)


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
