"""Serial IDs and running aggregates that avoid sorting a whole table or hot key in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.scalar import (
    ColumnOrName,
    as_column,
    bucket_index,
    coalesce_default,
    array_literal,
)
from castlake.operators.skew import HotKeys, Key, key_columns
from castlake.runtime.scratch import materialize

# Slice boundaries are sent to every task, so cap the number of slices.
MAX_SLICES = 20_000

_SAMPLED_ROWS_PER_SLICE = 10
_SLICE = "_slice"


def assign_serial_ids(
    df: DataFrame, column: str, order_by: Key, start: int = 1
) -> DataFrame:
    """Assign consecutive IDs beginning at ``start``, in ascending ``order_by`` order.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of the
    preceding partitions. The intermediate result is materialized so that task retries can't change
    the IDs. Tied rows are distributed by their source partition ID.
    """
    order_cols = key_columns(order_by)
    partitioned_df = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_range")
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (max((row["_range"] for row in partition_stats), default=0) + 1)
    next_id = start
    for partition_id, min_monotonic_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - min_monotonic_id
        next_id += row_count
    serial_id = F.col("_place") + F.get(
        array_literal(offsets, "array<bigint>"), F.col("_range")
    )
    return partitioned_df.withColumn(column, serial_id).drop("_range", "_place")


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows preceding or following each row of an ordered group.

    ``accumulate`` is the window aggregate. ``summarize`` computes a slice's partial aggregate from
    the value and the row's position. ``combine`` merges the result from the row's own slice with
    the result from the preceding or following slices.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[Column]
    ) -> Column:
        # An expanding frame runs in linear time, so reverse the sort order to look ahead.
        order_by = [
            column.desc() if self.looks_ahead else column for column in order_by
        ]
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return self.accumulate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate for the last non-null value before the current row."""
    return RunningAggregate(as_column(value), _last_non_null, F.max_by, F.coalesce)


def first_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate for the first non-null value after the current row."""
    return RunningAggregate(
        as_column(value), _last_non_null, F.min_by, F.coalesce, looks_ahead=True
    )


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate for the minimum value after the current row."""
    return RunningAggregate(
        as_column(value), F.min, lambda v, _: F.min(v), F.least, looks_ahead=True
    )


def preceding_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum that excludes the current row and is 0 for the first row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda v, _: F.sum(v), _null_safe_add
    )


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[ColumnOrName],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``hot_keys.key``.

    The ``order_by`` columns must be non-null integers. Non-hot keys use a single window. Hot keys
    are split into consecutive slices that are sorted in separate tasks, and one partial aggregate
    per slice propagates the running value across slice boundaries.
    """
    order_by = [as_column(column) for column in order_by]
    window_exprs = {
        name: agg.combine(agg.over(agg.value, hot_keys.key, order_by), F.lit(None))
        for name, agg in aggs.items()
    }
    if not hot_keys.row_estimates:
        return df.withColumns(window_exprs)
    hot_df = _with_sliced_running_aggregates(
        materialize(df.where(hot_keys.is_hot)), hot_keys, order_by, aggs
    )
    return df.where(~hot_keys.is_hot).withColumns(window_exprs).unionByName(hot_df)


def _with_sliced_running_aggregates(
    hot_df: DataFrame,
    hot_keys: HotKeys,
    order_by: list[Column],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    sort_key = F.array(*(column.cast("bigint") for column in order_by))
    slice_index = bucket_index(
        sort_key, _sample_slice_boundaries(hot_df, hot_keys, sort_key), "array<bigint>"
    )
    # Wrap the key in a struct to make the join below null-safe, matching window semantics.
    sliced_df = hot_df.withColumns(
        {"_group": F.struct(*hot_keys.key), _SLICE: slice_index}
    )
    slice_key = ["_group", _SLICE]

    partial_aggs = []
    carry_exprs = []
    local_exprs = {}
    result_exprs = {}
    for name, agg in aggs.items():
        value, carry_col = agg.value, f"_far_{name}"
        partial_aggs.append(
            agg.summarize(value, F.when(value.isNotNull(), sort_key)).alias(carry_col)
        )
        carry_exprs.append(
            agg.over(F.col(carry_col), ["_group"], [F.col(_SLICE)]).alias(carry_col)
        )
        local_exprs[name] = agg.over(value, slice_key, order_by)
        result_exprs[name] = agg.combine(F.col(name), F.col(carry_col))

    carry_df = (
        sliced_df.groupBy(*slice_key)
        .agg(*partial_aggs)
        .select(*slice_key, *carry_exprs)
    )
    joined_df = sliced_df.withColumns(local_exprs).join(carry_df, slice_key, "left")
    return joined_df.withColumns(result_exprs).drop(*carry_df.columns)


def _sample_slice_boundaries(
    hot_df: DataFrame, hot_keys: HotKeys, sort_key: Column
) -> list[list[int]]:
    """Estimate boundaries that split hot-key rows evenly, using a fixed sample size per slice."""
    sample_size = min(hot_keys.piece_budget, MAX_SLICES) * _SAMPLED_ROWS_PER_SLICE
    sample_rate = min(1.0, sample_size / sum(hot_keys.row_estimates.values()))
    sampled_df = hot_df.select(sort_key.alias("position")).sample(sample_rate, seed=0)
    limited_df = sampled_df.orderBy(F.xxhash64("position")).limit(sample_size)
    return sorted(row.position for row in limited_df.collect())[
        ::_SAMPLED_ROWS_PER_SLICE
    ]


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce_default(near, 0) + coalesce_default(far, 0)
