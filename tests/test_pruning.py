"""Test the pruning filters that let a batch avoid scanning or shuffling an entire stored table."""

import random

from pyspark.sql.functions import lit, nullif

from tests.awkward import GREATEST_LONG, LEAST_LONG
from tests.compare import get_final_plan, collect_sorted_rows
from tonearm.functions.clock import DAY_MS
from tonearm.operators.pruning import (
    MAX_BROADCAST_KEYS,
    compute_pruning_bounds,
    split_by_batch_keys,
    build_range_filter,
)


def test_range_filter_covers_all_ranges_with_bounded_predicate_count(spark):
    rng = random.Random(0)
    starts = [*rng.sample(range(4_000), 150), *rng.sample(range(6_000, 9_900), 150)]
    ranges = [(start, start + rng.choice([0, 3, 60])) for start in starts]
    condition = build_range_filter("id", ranges)
    matched_ids = {
        value for (value,) in collect_sorted_rows(spark.range(10_000).filter(condition))
    }
    assert matched_ids >= {
        value for lower, upper in ranges for value in range(lower, upper + 1)
    }
    assert matched_ids.isdisjoint(range(4_100, 6_000))
    assert str(condition).count(">=") <= 16


def test_time_filter_excludes_gaps_between_outlier_timestamps(spark):
    def make_ts_df(*values):
        return spark.createDataFrame([(value,) for value in values], "ts long")

    batch_df = make_ts_df(None, LEAST_LONG, 100 * DAY_MS, GREATEST_LONG)
    expected_ts = [
        None,
        LEAST_LONG + 5,
        100 * DAY_MS - 5,
        100 * DAY_MS + 5,
        GREATEST_LONG,
    ]
    stored_df = make_ts_df(*expected_ts, 0, 100 * DAY_MS - 6, 100 * DAY_MS + 6)
    assert collect_sorted_rows(
        stored_df.filter(compute_pruning_bounds(batch_df, "ts", 5).times)
    ) == [(ts,) for ts in expected_ts]
    assert stored_df.filter(compute_pruning_bounds(make_ts_df(), "ts").times).isEmpty()


def test_time_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    plan = get_final_plan(
        stored_df.filter(compute_pruning_bounds(spark.range(3, 5), "id").times)
    )
    assert "GreaterThanOrEqual(id,3)" in plan.partition("PushedFilters")[2]


def test_key_pruning_avoids_shuffle_and_is_skipped_above_broadcast_limit(spark):
    stored_df = spark.range(1_000).select(nullif("id", lit(7)).alias("key"))
    batch_df = spark.createDataFrame([(None,), (3,), (3,), (-1,)], "key long")
    candidate_df, unmatched_df = split_by_batch_keys(stored_df, batch_df, ["key"], 4)
    assert (collect_sorted_rows(candidate_df), unmatched_df.count()) == (
        [(None,), (3,)],
        998,
    )
    assert "hashpartitioning" not in get_final_plan(candidate_df) + get_final_plan(
        unmatched_df
    )
    candidate_df, unmatched_df = split_by_batch_keys(
        stored_df, batch_df, ["key"], MAX_BROADCAST_KEYS + 1
    )
    assert candidate_df is stored_df and unmatched_df.isEmpty()
