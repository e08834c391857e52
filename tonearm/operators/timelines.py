"""Skew-aware ordered operations that avoid sorting all rows of a hot key in one task.

Non-skewed keys use a regular window. Hot keys are range-partitioned into equally sized partitions,
regardless of their time distribution, and sorted in parallel. Only a summary of each partition is
propagated to the next.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_add,
    when,
)

from tonearm.functions.clock import floor_div, saturating_add
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.ranking import with_global_row_number, range_partition_and_sort
from tonearm.operators.skew import Keys


class Direction(Enum):
    """Search direction along a timeline."""

    BACKWARD = -1
    FORWARD = 1

    def from_afar(self, column: str) -> Column:
        """Return the sort order that puts rows in this direction before the current row."""
        return asc(column) if self is Direction.BACKWARD else desc(column)


def with_neighbour(
    df: DataFrame, keys: Keys, order: Sequence[str], direction: Direction
) -> DataFrame:
    """Deduplicate rows and add `neighbour`: the key's previous or next row as a struct, or null.

    Rows are sorted by `order`, nulls last. The `order` columns must uniquely identify each distinct
    row within a key. Keys must be non-null.
    """
    sort_order = [asc_nulls_last(name) for name in order]
    row_struct = struct(*[name for name in df.columns if name not in keys.columns])
    key_window = Window.partitionBy(*keys.columns).orderBy(*sort_order)
    regular_result = (
        keys.ordinary_rows(df)
        .withColumn("neighbour", lead(row_struct, direction.value).over(key_window))
        .filter(~col("neighbour").eqNullSafe(row_struct))
    )
    if keys.hot is None:
        return regular_result

    numbered = with_global_row_number(
        keys.hot_rows(df).distinct(), [*keys.columns, *sort_order], "_place"
    )
    shifted_row_number = (col("_place") - direction.value).alias("_place")
    neighbours = numbered.select(
        shifted_row_number, *keys.columns, row_struct.alias("neighbour")
    )
    hot_result = numbered.join(neighbours, ["_place", *keys.columns], "left").drop(
        "_place"
    )
    return regular_result.unionByName(hot_result)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    value_col: str,
    outputs: Mapping[str, Direction],
) -> DataFrame:
    """Add `value_col` from the nearest `right` row with the same key to each `left` row.

    `outputs` maps each new column to its search direction; exact `ts` matches are included. The
    column is null if there is no match in that direction or the left row's `ts` is null. Ties on
    `ts` resolve to the smallest value. Keys must be non-null, as must `ts` and `value_col` in
    `right`.
    """
    right = right.select(*keys.columns, "ts", col(value_col).alias("_value"))
    timeline = union_all([right, left])
    nearest_cols = {
        name: _nearest_value(keys.columns, direction)
        for name, direction in outputs.items()
    }
    joined = (
        keys.ordinary_rows(timeline)
        .withColumns(nearest_cols)
        .filter(col("_value").isNull())
    )
    if keys.hot is not None:
        hot_values = _resolve_as_of_values(
            keys.hot_rows(timeline), keys.columns, outputs
        )
        joined = union_all(
            [
                joined,
                lookup_join(keys.hot_rows(left), hot_values, ["ts", *keys.columns]),
            ]
        )
    output_cols = [
        when(col("ts").isNotNull(), col(name)).alias(name) for name in outputs
    ]
    return joined.select(*left.columns, *output_cols)


def _nearest_value(partition_cols: Sequence[str], direction: Direction) -> Column:
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(direction.from_afar("ts"), desc_nulls_last("_value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return last("_value", ignorenulls=True).over(fill_window)


def _resolve_as_of_values(
    timeline: DataFrame, keys: Sequence[str], outputs: Mapping[str, Direction]
) -> DataFrame:
    """Resolve `outputs` per key and `ts` within each range, falling back to other ranges."""
    ts_values = timeline.groupBy(*keys, "ts").agg(F.min("_value").alias("_value"))
    ts_values = range_partition_and_sort(ts_values, [*keys, "ts"])
    range_key = [*keys, "_range"]
    right_ts = when(col("_value").isNotNull(), col("ts"))
    boundary_aggs = []
    carry_cols = {}
    output_cols = []
    for name, direction in outputs.items():
        boundary_fn = max_by if direction is Direction.BACKWARD else min_by
        carry_window = (
            Window.partitionBy(*keys)
            .orderBy(direction.from_afar("_range"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_name = f"_carried_{name}"
        boundary_aggs.append(boundary_fn("_value", right_ts).alias(carry_name))
        carry_cols[carry_name] = last(carry_name, ignorenulls=True).over(carry_window)
        output_cols.append(
            coalesce(_nearest_value(range_key, direction), carry_name).alias(name)
        )
    range_summaries = (
        ts_values.groupBy(*range_key).agg(*boundary_aggs).withColumns(carry_cols)
    )
    return ts_values.join(range_summaries, range_key).select(*keys, "ts", *output_cols)


def trailing_counts(
    events: DataFrame, keys: Sequence[str], window_ms: int, output_col: str
) -> DataFrame:
    """For each event, count events with the same key in `[ts - window_ms, ts]`, inclusive.

    Events are assigned to buckets of `window_ms` and replicated into the next bucket, where they
    expire after the same offset. Running sums then give the count in linear time, whereas a
    sliding frame would re-aggregate the entire window for every row.
    """
    replicated = events.select(
        *keys, "ts", explode(array(lit(0), lit(1))).alias("_older")
    )
    replicated = replicated.withColumns(
        {
            "_slice": try_add(floor_div("ts", window_ms), "_older"),
            "_offset": pmod("ts", lit(window_ms)),
        }
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_offset", "_older")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    delta = when(col("_older") == 0, 1).otherwise(-1)
    return (
        replicated.withColumn(
            output_col,
            F.sum("_older").over(full_window) + F.sum(delta).over(running_window),
        )
        .filter(col("_older") == 0)
        .select(*keys, "ts", output_col)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals (`start_ts`, `end_ts`) that are at most `gap_ms` apart.

    Callers should pre-aggregate raw events into one interval per `gap_ms` bucket. This bounds the
    rows per key by the length of its timeline, regardless of event volume.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("_reached", previous_max_end)
        .withColumn(
            "_run",
            count_if(col("start_ts") > saturating_add("_reached", gap_ms)).over(
                running_window
            ),
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *aggregations,
        )
        .drop("_run")
    )
