"""Tests comparing the time-series operators with brute-force reference implementations."""

import random

import pytest
from pyspark.sql.functions import col, count

from tests.awkward import GREATEST_LONG, LEAST_LONG
from tests.compare import collect_sorted_rows
from tonearm.operators.skew import HOT_KEY_SETTING, Keys
from tonearm.operators.timelines import (
    Direction,
    as_of_join,
    merge_intervals,
    trailing_counts,
    with_neighbour,
)


def make_random_points(seed: int, size: int = 300) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    points = {
        (rng.choice([1, 1, 1, 2, 3]), rng.randint(-200, 200)) for _ in range(size)
    }
    return sorted(points | {(1, LEAST_LONG), (1, GREATEST_LONG), (4 + seed, 0)})


@pytest.fixture(params=[0, 100, 10_000], ids=["all hot", "one hot", "none hot"])
def hot_keys(request, settings):
    """Vary the hot-key threshold, with coalescing off so hot keys span many range partitions."""
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    settings({HOT_KEY_SETTING: str(request.param), coalesce_setting: "false"})


@pytest.mark.parametrize("direction", Direction)
def test_with_neighbour_returns_adjacent_timestamp_per_key(spark, hot_keys, direction):
    rows = make_random_points(1)
    df = spark.createDataFrame(rows + rows[::3], "key long, ts long")
    actual = with_neighbour(df, Keys.of(df, "key"), ["ts"], direction)

    def find_neighbour(key, ts):
        candidates = [t for k, t in rows if k == key and (t - ts) * direction.value > 0]
        return min(candidates, key=lambda t: abs(t - ts), default=None)

    expected = [(key, ts, find_neighbour(key, ts)) for key, ts in rows]
    assert (
        collect_sorted_rows(
            actual.select("key", "ts", col("neighbour.ts").alias("other"))
        )
        == expected
    )


def test_as_of_join_returns_min_value_of_nearest_matches_in_each_direction(
    spark, hot_keys
):
    probes = [(1, None), *sorted(make_random_points(2) + make_random_points(2)[::9])]
    facts = make_random_points(3, size=30)
    fact_rows = [(key, ts, value) for key, ts in facts for value in (ts, GREATEST_LONG)]
    probe_df = spark.createDataFrame(probes, "key long, ts long")
    actual = as_of_join(
        probe_df,
        spark.createDataFrame(fact_rows, "key long, ts long, value long"),
        Keys.of(probe_df, "key"),
        "value",
        {"before": Direction.BACKWARD, "after": Direction.FORWARD},
    )

    def find_nearest(key, ts):
        timestamps = [t for k, t in facts if k == key and ts is not None]
        before = [t for t in timestamps if t <= ts]
        after = [t for t in timestamps if t >= ts]
        return max(before, default=None), min(after, default=None)

    assert collect_sorted_rows(actual) == [
        (key, ts, *find_nearest(key, ts)) for key, ts in probes
    ]


@pytest.mark.parametrize("span", [1, 10, 1_000])
def test_trailing_counts_include_both_window_bounds(spark, span):
    rows = make_random_points(4)
    actual = trailing_counts(
        spark.createDataFrame(rows, "key long, ts long"), ["key"], span, "n"
    )
    assert collect_sorted_rows(actual) == [
        (key, ts, sum(k == key and ts - span <= t <= ts for k, t in rows))
        for key, ts in rows
    ]


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    intervals = [(1, 0, 100), (1, 5, 6), (1, 110, 120), (1, 131, 131), (2, 121, 122)]
    df = spark.createDataFrame(intervals, "key long, start_ts long, end_ts long")
    actual = merge_intervals(df, ["key"], 10, [count("*")])
    assert collect_sorted_rows(actual) == [
        (1, 0, 120, 3),
        (1, 131, 131, 1),
        (2, 121, 122, 1),
    ]
