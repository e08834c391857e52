"""Hand-computed tests of non-obvious mart semantics, plus tests of the write and publish jobs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.awkward import write_edge_case_tables
from tests.builders import events, delete_last_commits, to_epoch_ms
from tests.compare import (
    assert_tables_equal,
    get_final_plan,
    collect_sorted_rows,
    run_sql,
)
from tonearm.jobs import serving
from tonearm.jobs.end_to_end import run_lake_pipeline
from tonearm.jobs.gold import read_mart, write_marts
from tonearm.plans import gold, listening, silver, totals
from tonearm.queries.definitions import load_definition
from tonearm.queries.gold import serving_tables_refresh
from tonearm.queries.trial import scratch_database_name
from tonearm.schemas import AUTH, LISTEN
from tonearm.sources.topics import ArchivedTopics
from tonearm.storage.replacement import Replacement

STATUS_MART = "event_status_grouping"
SONG_MART = "top_songs_by_play_count"


def test_daily_mart_counts_listen_once_per_distinct_timestamp_in_same_second(spark):
    listens = events(
        spark, LISTEN, "userId sessionId ts", (1, 1, 10_005), (2, None, 10_006)
    )
    mart = gold.daily_user_listen_counts(
        silver.build_fact(listens, LISTEN), silver.dim_time(listens)
    )
    exact_counts = listening.daily_listens(listens).select(
        "userId", "session_listen_count"
    )
    assert collect_sorted_rows(mart) == [(1, 1970, 1, 1, 2), (2, 1970, 1, 1, 0)]
    assert collect_sorted_rows(exact_counts) == [(1, 1), (2, 0)]


def test_daily_mart_excludes_listens_missing_from_time_dimension(spark):
    listens = events(spark, LISTEN, "userId sessionId ts", (1, 1, 1_000), (2, 1, 2_000))
    stale_dim_time = silver.dim_time(listens.filter("userId = 1"))
    mart = gold.daily_user_listen_counts(
        silver.build_fact(listens, LISTEN), stale_dim_time
    )
    assert collect_sorted_rows(mart) == [(1, 1970, 1, 1, 1)]


def test_rates_are_null_when_denominator_is_zero(spark):
    logins = events(
        spark, AUTH, "userId level success", (1, "trial", None), (1, "Paid", None)
    )
    assert collect_sorted_rows(gold.conversion_rates(logins)) == [(1, 0, 0, None)]
    assert collect_sorted_rows(gold.mean_session_time(logins)) == [(1, None)]


def test_weekday_mart_groups_by_iso_week_across_years(spark):
    listens = events(
        spark,
        LISTEN,
        "ts duration",
        (to_epoch_ms("2024-12-30"), 1.0),
        (to_epoch_ms("2026-01-04"), 2.0),
    )
    assert collect_sorted_rows(gold.weekday_mean_listening_time(listens)) == [(1, 1.5)]


def test_marts_written_together_share_fact_table_scans(spark, lake):
    scan_counts = {name: spark.sparkContext.accumulator(0) for name in silver.FACTS}

    def build_single_event(kind):
        return events(spark, kind, "userId sessionId ts", (1, 1, 1_000))

    def build_instrumented_table(name):
        df = silver.table(name, build_single_event)

        def count_rows(batches):
            for batch in batches:
                scan_counts[name].add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema) if name in scan_counts else df

    write_marts(spark, build_instrumented_table, lake.gold)
    assert {name: total.value for name, total in scan_counts.items()} == {
        "fact_auth_events": 2,
        "fact_listen_events": 2,
        "fact_page_view_events": 1,
    }


def test_shared_aggregates_keep_null_keys_separate_and_count_duplicates(spark):
    duplicate = (1, 1, None, None, 3.0)
    rows = [duplicate, duplicate, (None, 1, None, "", 6.0), (2, None, 0, "a", None)]
    aggregates = totals.share_listens(
        events(spark, LISTEN, "userId sessionId ts song duration", *rows)
    )
    dim_user = events(
        spark, AUTH, "userId level", (None, "paid"), (1, None), (2, "free")
    )
    assert collect_sorted_rows(gold.top_songs_by_play_count(aggregates)) == [
        (None, 2),
        ("", 1),
        ("a", 0),
    ]
    assert collect_sorted_rows(gold.weekday_mean_listening_time(aggregates)) == [
        (None, 4.0),
        (1, None),
    ]
    assert collect_sorted_rows(
        gold.free_vs_paid_users_comparison(aggregates, dim_user)
    ) == [(None, 2), ("free", 1)]


def write_status_mart(spark, lake, *rows):
    df = spark.createDataFrame(list(rows), "status long, event_count long")
    Replacement.stage(df, lake.gold, STATUS_MART).switch()


def test_rows_outside_serving_type_ranges_are_rejected_intact(spark, lake):
    valid_rows = [(None, 0), (65_535, 2**32 - 1)]
    write_status_mart(spark, lake, *valid_rows, (-1, 2**32), (200, 2**32), (65_536, 1))
    database = scratch_database_name()
    for _ in range(2):
        serving.publish_marts(spark, lake.gold, lake.serving, database, [STATUS_MART])

    published = serving.read_published(spark, database, STATUS_MART)
    assert spark.catalog.getTable(f"{database}.{STATUS_MART}").tableType == "EXTERNAL"
    assert published.dtypes == [("status", "int"), ("event_count", "bigint")]
    assert collect_sorted_rows(published) == valid_rows
    assert collect_sorted_rows(
        serving.read_rejected(spark, lake.serving, STATUS_MART)
    ) == [
        (-1, 2**32, "status,event_count"),
        (200, 2**32, "event_count"),
        (65_536, 1, "status"),
    ]


def test_publish_in_place_with_known_schema_runs_only_two_write_jobs(spark, lake):
    write_status_mart(
        spark, lake, (None, None), (200, 1), (200, 1), (None, -1), (65_536, None)
    )
    schemas = {STATUS_MART: read_mart(spark, lake.gold, STATUS_MART).schema}
    sc = spark.sparkContext
    database = scratch_database_name()
    sc.setLocalProperty("spark.jobGroup.id", database)
    try:
        serving.publish_in_place(
            spark, lake.gold, lake.serving, database, [STATUS_MART], schemas
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    assert len(sc.statusTracker().getJobIdsForGroup(database)) == 2
    published = serving.read_published(spark, database, STATUS_MART)
    assert published.dtypes == [("status", "int"), ("event_count", "bigint")]
    assert collect_sorted_rows(published) == [(None, None), (200, 1), (200, 1)]
    rejected = spark.read.parquet(f"{lake.serving}/current/rejected/{STATUS_MART}")
    assert collect_sorted_rows(rejected) == [
        (None, -1, "event_count"),
        (65_536, None, "status"),
    ]


def test_out_of_range_filter_is_pushed_down_to_scan(spark, lake):
    write_status_mart(spark, lake, (200, 1))
    _, rejected = serving.split_by_type_range(read_mart(spark, lake.gold, STATUS_MART))
    assert (
        "LessThan(status,0)" in get_final_plan(rejected).partition("PushedFilters")[2]
    )


def test_integer_column_without_serving_type_raises(spark):
    with pytest.raises(ValueError, match="id"):
        serving.split_by_type_range(spark.range(1))


def test_failed_publish_leaves_all_tables_unchanged(spark, lake, monkeypatch):
    database = scratch_database_name()
    read_mart = serving.read_mart
    write_status_mart(spark, lake, (200, 1))
    serving.publish_marts(spark, lake.gold, lake.serving, database, [STATUS_MART])
    write_status_mart(spark, lake, (404, 2))

    def read_or_fail(spark, path, name):
        failing_df = spark.range(1).select(
            raise_error("lost block").cast("string").alias("song")
        )
        return failing_df if name == SONG_MART else read_mart(spark, path, name)

    monkeypatch.setattr(serving, "read_mart", read_or_fail)
    with pytest.raises(PySparkException, match="lost block"):
        serving.publish_marts(
            spark, lake.gold, lake.serving, database, [STATUS_MART, SONG_MART]
        )
    assert collect_sorted_rows(
        serving.read_published(spark, database, STATUS_MART)
    ) == [(200, 1)]

    serving.publish_marts(spark, lake.gold, lake.serving, database, [STATUS_MART])
    assert collect_sorted_rows(
        serving.read_published(spark, database, STATUS_MART)
    ) == [(404, 2)]


def test_pipeline_rerun_resumes_from_checkpoints_and_replaces_marts(spark, inbox, lake):
    database = scratch_database_name()
    for part in range(2):
        write_edge_case_tables(inbox, part, 2)
        delete_last_commits(lake.checkpoints)
        run_lake_pipeline(ArchivedTopics(spark, inbox), lake, database)
        served = serving.read_published(spark, database, "daily_user_listen_counts")
        assert_tables_equal(served, run_sql(inbox, load_definition("lake_end_to_end")))


def test_refresh_publishes_history_then_adds_topic_events(spark, folders):
    result = serving_tables_refresh(spark, folders["small"])
    sql = """
        SELECT run, song, count(sessionId)
        FROM (
            SELECT unnest([1, 2]) AS run, song, sessionId FROM ${listens}
            UNION ALL SELECT 2, song, sessionId FROM ${topic_events} WHERE topic = 'listen_topic'
        )
        GROUP BY ALL
    """
    served = result.filter(result.mart == SONG_MART).select(
        "run_number", "group_key", "measure_value"
    )
    assert collect_sorted_rows(served) == collect_sorted_rows(
        run_sql(folders["small"], sql)
    )
