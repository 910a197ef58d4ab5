"""Row numbering and running aggregates that avoid sending a large group through a single task."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.sizes import is_small
from tillhouse.operators.skew import SLICE_BOUNDARIES, HotKeys, find_hot_keys, skew_join
from tillhouse.scratch import materialize

_SLICE = "_slice"
_ROW = "_row"
_IS_BOUNDARY = "_is_cut"
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(
    frame: DataFrame,
    order: Sequence[str | Column],
    name: str,
    *,
    after: int = 0,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number all rows ``after + 1, after + 2, ...`` by ``order``, which must have no ties.

    ``running`` maps new running total columns to their source columns. Totals include the current
    row. A small DataFrame is sorted in one task, and any other by :func:`with_position_by_range`.
    """
    if not is_small(frame):
        return with_position_by_range(frame, order, name, after=after, running=running)
    global_window = Window.partitionBy(lit(0)).orderBy(*order)
    running_window = global_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        output: F.sum(column).over(running_window)
        for output, column in (running or {}).items()
    }
    return materialize(
        frame.withColumns({name: F.count("*").over(running_window) + after, **sums})
    )


def with_position_by_range(
    frame: DataFrame,
    order: Sequence[str | Column],
    name: str,
    *,
    after: int = 0,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`with_position`, but use range partitioning regardless of input size.

    Each partition is sorted, then offset by the totals of the preceding partitions. Only those
    totals, one row per partition, are collected to the driver.
    """
    running = running or {}
    partitioned = materialize(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_SLICE, spark_partition_id())
        .withColumn(_ROW, monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    sums = [F.sum(column).alias(output) for output, column in running.items()]
    summary = partitioned.groupBy(_SLICE).agg(F.count("*").alias(name), *sums)
    totals = {row[_SLICE]: row for row in summary.collect()}

    def partition_offset(output: str) -> Column:
        preceding_ids = range(max(totals, default=0))
        values = (
            totals[index][output] or 0 if index in totals else 0
            for index in preceding_ids
        )
        offsets = split(lit(",".join(map(str, accumulate(values, initial=0)))), ",")
        data_type = summary.schema[output].dataType.simpleString()
        return offsets.cast(f"array<{data_type}>")[col(_SLICE)]

    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {name: partition_offset(name) + col(_ROW) + 1 + after}
    for output, column in running.items():
        columns[output] = partition_offset(output) + F.sum(column).over(running_window)
    return partitioned.withColumns(columns).drop(_SLICE, _ROW)


def top_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so a group of any size is safe.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("position", position).filter(col("position") <= count)


class RunningAggregate(NamedTuple):
    """A value, its aggregate function, and a function that combines two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> RunningAggregate:
    """Define the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def preceding_min(value: Column) -> RunningAggregate:
    """Define the minimum over preceding rows, or null if none has a value."""
    return RunningAggregate(value, F.min, least)


def preceding_max(value: Column) -> RunningAggregate:
    """Define the maximum over preceding rows, or null if none has a value.

    For a struct that starts with the ordering columns, this gives the latest preceding row.
    """
    return RunningAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    stored: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group.

    Each step maps new column names to aggregates, and may use columns from earlier steps. All steps
    share one shuffle. A hot key's rows are split into consecutive slices that run in different
    tasks, each starting from the aggregate of the preceding slices.

    A large DataFrame is read more than once and is therefore materialized, unless ``stored``
    indicates that it is read directly from storage.
    """
    hot_keys = None
    if not is_small(frame):
        frame = frame if stored else materialize(frame)
        hot_keys = find_hot_keys(frame, by, order)
    if hot_keys is None:
        for aggregates in steps:
            frame = _aggregate_preceding_rows(
                frame, by, order, aggregates, carried=False
            )
        return frame

    frame = _with_slice(frame, hot_keys, order)
    for aggregates in steps:
        frame = _aggregate_preceding_slices(frame, by, aggregates)
        # With the flag among the window's partition keys, the next summary skips unsplit groups.
        frame = _aggregate_preceding_rows(
            frame, [*by, _SLICE, _IS_BOUNDARY], order, aggregates, carried=True
        )
    return frame.drop(_SLICE, _IS_BOUNDARY)


def _preceding_window(by: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_rows(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    carried: bool,
) -> DataFrame:
    columns = {}
    for name, spec in aggregates.items():
        initial = col(name) if carried else lit(None)
        columns[name] = spec.combine(
            initial, spec.aggregate(spec.value).over(_preceding_window(by, order))
        )
    return frame.withColumns(columns)


def _with_slice(frame: DataFrame, hot_keys: HotKeys, order: Sequence[str]) -> DataFrame:
    """Find each row's slice by binary search over its group's boundaries. Unsplit groups get 0.

    The search is unrolled to keep it in generated code, which avoids copying the boundaries per row.
    """
    index = col("_passed")
    indexed = hot_keys.with_cuts(frame).withColumn("_passed", lit(0))
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        next_index = index + (1 << bit)
        reached_boundary = get(SLICE_BOUNDARIES, next_index - 1) <= struct(*order)
        indexed = indexed.withColumn(
            "_passed", when(reached_boundary, next_index).otherwise(index)
        )
    # Spark inlines the expression behind a join key, and this one triples in size with every step.
    # A generator stops the inlining.
    slice_id = explode(array(index)).alias(_SLICE)
    return indexed.withColumn(_IS_BOUNDARY, col(SLICE_BOUNDARIES).isNotNull()).select(
        *frame.columns, _IS_BOUNDARY, slice_id
    )


def _aggregate_preceding_slices(
    frame: DataFrame, by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add each aggregate over the preceding slices. The hot key probe bounds the slice count."""
    frame = frame.withColumn("_group", struct(*by))
    slices = (
        frame.filter(_IS_BOUNDARY)
        .groupBy("_group", _SLICE)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    window = _preceding_window(["_group"], [_SLICE])
    initial_values = slices.withColumns(
        {
            name: spec.aggregate(col(name)).over(window)
            for name, spec in aggregates.items()
        }
    )
    return frame.join(
        broadcast(materialize(initial_values)), ["_group", _SLICE], "left"
    ).drop("_group")


def exact_quantiles(
    frame: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's number of ``rows``, and the ``mean`` and named quantiles of a column.

    A quantile is the smallest value with at least the given fraction of rows at or below it.
    """
    counts = materialize(frame.groupBy(*by, column).agg(F.count("*").alias("_equal")))
    group_sizes = counts.groupBy(*by).agg(F.sum("_equal").alias("rows"))
    ranked = with_preceding_aggregates(
        counts, by, [column], {"_below": preceding_sum(col("_equal"))}, stored=True
    )
    cumulative_count = col("_below") + col("_equal")

    def quantile(probability: Fraction) -> Column:
        reaches_quantile = (
            cumulative_count * probability.denominator
            >= col("rows") * probability.numerator
        )
        return F.min(when(reaches_quantile, col(column)))

    weighted = col(column) * col("_equal").cast("decimal(19,0)")
    return (
        skew_join(ranked, group_sizes, by, probe=counts)
        .groupBy(*by, "rows")
        .agg(
            (F.sum(weighted).cast("double") / col("rows")).alias("mean"),
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
