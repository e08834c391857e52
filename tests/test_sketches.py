"""Tests that approximate reports match the exact results within their error bounds."""

import pytest
from pyspark.sql.functions import col, expr

from tests.compare import collect_sorted_rows, run_sql
from tonearm.plans.sketches import heavy_hitter_titles
from tonearm.queries.audits import arrival_lag_quantiles_approx
from tonearm.queries.listening import (
    listen_duration_quantiles_approx,
    listeners_by_level_approx,
    song_heavy_hitters_approx,
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, folders) -> str:
    return folders[request.param]


def assert_near_quantile(estimate, sorted_values: list, quantile: float) -> None:
    size = len(sorted_values)
    allowed_values = [
        candidate
        for rank, candidate in enumerate(sorted_values, start=1)
        if abs(rank - quantile * size) <= 0.002 * size + 1
    ]
    assert any(
        estimate == pytest.approx(value, rel=0, abs=0, nan_ok=True)
        for value in allowed_values
    )


def test_listener_estimates_are_within_tolerance_at_every_grain(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT grain, period_start, level, count(*), count(DISTINCT userId)
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                unnest([event_date, date_trunc('month', event_date)::DATE, NULL]) AS period_start
            FROM ${listens} WHERE event_date IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    actual = collect_sorted_rows(listeners_by_level_approx(spark, folder))
    for (*group, estimate), (*expected_group, listeners) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - listeners) <= max(0.05 * listeners, 2)


def test_duration_quantiles_are_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT date_trunc('week', event_date)::DATE, level, count(*),
            list(duration ORDER BY duration)
        FROM ${listens} WHERE event_date IS NOT NULL AND duration IS NOT NULL
        GROUP BY ALL
        """,
    )
    actual = collect_sorted_rows(listen_duration_quantiles_approx(spark, folder))
    pairs = zip(actual, collect_sorted_rows(exact), strict=True)
    for (*group, p50, p90, p99), (*expected_group, durations) in pairs:
        assert group == expected_group
        for estimate, quantile in ((p50, 0.5), (p90, 0.9), (p99, 0.99)):
            assert_near_quantile(estimate, durations, quantile)


def test_arrival_lag_quantiles_are_within_rank_error_and_counts_are_exact(
    spark, folder
):
    exact = run_sql(
        folder,
        """
        SELECT topic, make_timestamp(epoch_us(arrived_at))::DATE, count(*),
            count(*) FILTER (lag_ms > 86400000), max(lag_ms), list(lag_ms ORDER BY lag_ms)
        FROM (
            SELECT *, epoch_us(arrived_at) // 1000 - ts AS lag_ms FROM ${decoded_messages}
            WHERE ts BETWEEN -62135596800000 AND 253402300799999
        )
        GROUP BY ALL
        """,
    )
    actual = collect_sorted_rows(arrival_lag_quantiles_approx(spark, folder))
    for (*group, p50, p99), (*expected_group, lags) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert group == expected_group
        assert_near_quantile(p50, lags, 0.5)
        assert_near_quantile(p99, lags, 0.99)


def assert_heavy_hitters(actual: list[tuple], play_counts: dict[str, int]) -> None:
    total = sum(play_counts.values())
    assert {song for song, n in play_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for song, estimate, total_plays in actual:
        assert total_plays == total
        assert play_counts[song] >= 0.004 * total
        assert abs(estimate - play_counts[song]) <= 0.001 * total


def test_finds_heavy_hitters(spark, folder):
    sql = "SELECT * FROM ${gold_top_songs_by_play_count} WHERE song IS NOT NULL"
    play_counts = dict(collect_sorted_rows(run_sql(folder, sql)))
    assert_heavy_hitters(
        collect_sorted_rows(song_heavy_hitters_approx(spark, folder)), play_counts
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    song = expr(
        "CASE WHEN id < 1500 THEN 'early' WHEN id >= 298500 THEN 'late'"
        " WHEN id % 198 = 0 THEN 'spread' WHEN id % 251 = 0 THEN 'light' ELSE string(id) END"
    )
    listens = spark.range(300_000, numPartitions=partitions).select(
        col("id").alias("userId"), col("id").alias("sessionId"), song.alias("song")
    )
    actual = collect_sorted_rows(heavy_hitter_titles(listens))
    assert [title for title, _, _ in actual] == ["early", "late", "spread"]
    assert_heavy_hitters(
        actual, dict(collect_sorted_rows(listens.groupBy("song").count()))
    )
