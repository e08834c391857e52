"""Test streaming tables with multiple batches, restarts, replays, late events and clock skew."""

import os
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_tables
from tests.builders import (
    get_file_mtimes,
    append_file,
    append_events,
    append_messages,
    delete_last_commits,
    message,
    to_epoch_ms,
    make_records,
)
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tonearm.functions.clock import DAY_MS, MINUTE_MS
from tonearm.queries.definitions import load_definition
from tonearm.queries.live import listen_dedupe_stream
from tonearm.schemas import AUTH, LISTEN, LISTEN_KEY, PAGE_VIEW
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics
from tonearm.streaming import enrichment, patterns, summaries, timely
from tonearm.streaming.group import StreamGroup

MONDAY = to_epoch_ms("2026-03-02")


@pytest.fixture
def resume(spark, inbox, lake):
    """Run a job over the inbox, as if its previous run had crashed just before its last commit."""

    def run(job, *sources):
        delete_last_commits(lake.checkpoints)
        with StreamGroup(lake.checkpoints) as streams:
            table = job(
                streams, *[source(spark, inbox) for source in sources], lake.live
            )
        run.queries = streams.queries
        return table

    return run


def content(table) -> list[tuple]:
    return collect_sorted_rows(table.read().drop("shard"))


@pytest.mark.parametrize(
    ("name", "job", "source"),
    [
        ("dim_time_bounded_stream", timely.time_dimension, ArchivedTopics),
        ("daily_listens_stream", timely.daily_listens, ArchivedTopics),
        ("song_play_counts_stream", summaries.song_play_counts, Bronze),
        ("page_error_windows_stream", summaries.page_error_windows, Bronze),
        ("inactivity_sessions_stream", patterns.visits, Bronze),
        ("login_failure_alerts_stream", patterns.login_alerts, Bronze),
        ("listen_page_match_stream", patterns.listen_requests, Bronze),
    ],
)
def test_three_interrupted_runs_match_batch_result(inbox, resume, name, job, source):
    for part in range(3):
        write_edge_case_tables(inbox, part, 3)
        table = resume(job, source)
    assert_tables_equal(
        table.read().drop("shard"), run_sql(inbox, load_definition(name))
    )


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("dim_user_upsert", summaries.current_users),
        ("listen_enrichment_stream", enrichment.enrich_listens),
    ],
)
def test_upsert_and_enrichment_are_independent_of_arrival_order(
    folders, inbox, resume, name, job
):
    for part in (2, 0, 1):
        write_edge_case_tables(inbox, part, 3)
        table = resume(
            job, lambda spark, _: Bronze(spark, folders["awkward"]), ArchivedTopics
        )
    actual = table.read().drop("shard", "arrived_ms")
    assert_tables_equal(actual, run_sql(folders["awkward"], load_definition(name)))


def assert_on_time_listens_deduplicated(actual, folder):
    columns = ", ".join(actual.columns)
    sql = f"SELECT {columns} FROM ${{topic_events}} WHERE timely AND topic = 'listen_topic'"
    source_rows = set(collect_sorted_rows(run_sql(folder, sql)))
    deduped_rows = collect_sorted_rows(actual)
    keys = {source_row[: len(LISTEN_KEY)] for source_row in source_rows}
    assert set(deduped_rows) <= source_rows
    assert (
        len(deduped_rows)
        == len(keys)
        == len({row[: len(LISTEN_KEY)] for row in deduped_rows})
    )


def test_deduplicates_on_time_listens(spark, folders):
    folder = folders["medium"]
    assert_on_time_listens_deduplicated(listen_dedupe_stream(spark, folder), folder)


def test_deduplicates_on_time_listens_across_restarts(inbox, resume):
    for part in range(3):
        write_edge_case_tables(inbox, part, 3)
        table = resume(timely.dedupe_listens, ArchivedTopics)
    assert_on_time_listens_deduplicated(table.read(), inbox)


@pytest.mark.parametrize("job", [timely.dedupe_listens, timely.daily_listens])
def test_job_is_stateless_and_loses_no_events_to_clock_skew(
    spark, inbox, lake, resume, job
):
    later_ts = MONDAY + 10 * DAY_MS
    batches = [
        [(MONDAY + DAY_MS, MONDAY), (MONDAY + 365 * DAY_MS, MONDAY)],
        [(0, MONDAY)],
        [(MONDAY - DAY_MS, MONDAY), (later_ts, later_ts)],
        [(later_ts, later_ts)],
    ]
    for listens in batches:
        messages = [
            message({"userId": 1, "ts": ts}, arrival_ts) for ts, arrival_ts in listens
        ]
        append_messages(inbox, LISTEN, messages)
    table = resume(
        job, lambda spark, folder: ArchivedTopics(spark, folder, files_per_batch=1)
    )

    quarantined_df = spark.read.parquet(f"{lake.live}/untimely/listen_events").select(
        "ts"
    )
    progress_reports = [query.lastProgress for query in resume.queries.values()]
    state_operators = [
        operator for report in progress_reports for operator in report.stateOperators
    ]
    assert table.read().count() == 3
    assert collect_sorted_rows(quarantined_df) == [(0,), (MONDAY + 365 * DAY_MS,)]
    assert state_operators == []


def file_by_file(spark, folder) -> ArchivedTopics:
    return ArchivedTopics(spark, folder, files_per_batch=1)


@pytest.mark.parametrize(
    "job", [timely.dedupe_listens, timely.time_dimension, timely.daily_listens]
)
def test_reading_topic_partitions_sequentially_loses_no_events(
    folders, inbox, resume, job
):
    append_messages(inbox, AUTH, [])
    append_messages(inbox, PAGE_VIEW, [])
    topic = pq.read_table(Path(folders["medium"], "listen_topic.parquet")).sort_by(
        "arrived_at"
    )
    for partition in topic["partition_id"].unique():
        append_file(
            inbox, LISTEN.topic, topic.filter(pc.field("partition_id") == partition)
        )
    actual = resume(job, file_by_file).read()

    if job is timely.dedupe_listens:
        assert_on_time_listens_deduplicated(actual, folders["medium"])
    elif job is timely.daily_listens:
        assert_tables_equal(
            actual, run_sql(folders["medium"], load_definition("daily_listens_stream"))
        )
    else:
        sql = "SELECT DISTINCT ts FROM ${topic_events} WHERE timely AND topic = 'listen_topic'"
        assert_tables_equal(actual.select("ts"), run_sql(folders["medium"], sql))


def test_reads_files_with_old_modification_times(inbox, resume):
    for play_count in (1, 2):
        append_events(inbox, LISTEN, [{"userId": 1, "sessionId": 1}])
        latest_file = max(Path(inbox).rglob("delivery-*"))
        os.utime(
            latest_file, (latest_file.stat().st_mtime - play_count * 30 * 86_400,) * 2
        )
        assert content(resume(summaries.song_play_counts, Bronze))[0][2] == play_count


def test_lost_checkpoint_is_not_treated_as_replay(spark, inbox, lake, resume):
    append_events(inbox, LISTEN, [{"userId": 1, "sessionId": 1}])
    resume(summaries.song_play_counts, Bronze)
    with pytest.raises(
        StreamingQueryException, match="restore the stream's checkpoint"
    ):
        with StreamGroup(f"{lake.checkpoints}-new") as streams:
            summaries.song_play_counts(streams, Bronze(spark, inbox), lake.live)


def test_small_batch_writes_only_updated_keys(spark, inbox, lake, resume):
    def run_batch(num_songs: int) -> int:
        existing_files = get_file_mtimes(lake.live).keys()
        listens = [
            {"userId": 1, "sessionId": 1, "song": str(n)} for n in range(num_songs)
        ]
        append_events(inbox, LISTEN, listens)
        assert len(resume(summaries.song_play_counts, Bronze).layers.folders()) <= 2
        return sum(
            pq.read_metadata(file).num_rows
            for file in get_file_mtimes(lake.live) - existing_files
        )

    assert [run_batch(num_songs) for num_songs in (3_000, 30, 30)] == [3_000, 30, 30]
    counts = (
        summaries.read_song_play_counts(spark, lake.live).groupBy("play_count").count()
    )
    assert collect_sorted_rows(counts) == [(1, 2_970), (3, 30)]


def test_lagging_topics_lose_no_events_when_another_topic_is_ahead(inbox, resume):
    def publish(event_type, *day_offsets):
        timestamps = [MONDAY + day * DAY_MS for day in day_offsets]
        append_messages(
            inbox,
            event_type,
            [message({"userId": 1, "ts": ts}, ts) for ts in timestamps],
        )

    publish(AUTH)
    publish(LISTEN, 0)
    for day in (1, 20, 40):
        publish(PAGE_VIEW, day)
    resume(
        timely.time_dimension, lambda spark, folder: ArchivedTopics(spark, folder, 1)
    )
    publish(AUTH, -10, 0)
    publish(LISTEN, 1, 2)
    table = resume(timely.time_dimension, ArchivedTopics)

    day_offsets = [(ts - MONDAY) // DAY_MS for ts, *_ in content(table)]
    assert day_offsets == [-10, 0, 1, 2, 20, 40]


def test_late_page_view_merges_visits_without_rewriting_other_dates(inbox, resume):
    gap_ms = patterns.VISIT_GAP_MS
    old_ts = MONDAY - 30 * DAY_MS
    long_visit_times = range(MONDAY + gap_ms, MONDAY + 15 * DAY_MS, gap_ms)
    append_events(
        inbox, PAGE_VIEW, [{"userId": 1, "ts": ts} for ts in (old_ts, MONDAY - gap_ms)]
    )
    append_events(
        inbox, PAGE_VIEW, [{"userId": 1, "ts": ts} for ts in long_visit_times]
    )
    table = resume(patterns.visits, Bronze)
    assert len(content(table)) == 3
    folders_before = set(table.folders())

    late_views = make_records(
        "userId ts page", (1, MONDAY, "Play"), (1, MONDAY + 10 * DAY_MS, "Play")
    )
    append_events(inbox, PAGE_VIEW, late_views)
    table = resume(patterns.visits, Bronze)
    assert content(table) == [
        (1, old_ts, old_ts, 1, 0),
        (1, MONDAY - gap_ms, long_visit_times[-1], len(long_visit_times) + 3, 2),
    ]
    assert len(folders_before & set(table.folders())) == 1


def test_late_login_failure_adds_and_updates_alerts_across_week_boundary(inbox, resume):
    def process_failures(*minutes):
        timestamps = [MONDAY + minute * MINUTE_MS for minute in minutes]
        append_events(
            inbox,
            AUTH,
            [{"userId": 1, "ts": ts, "success": False} for ts in timestamps],
        )
        alerts = content(resume(patterns.login_alerts, Bronze))
        return {(ts - MONDAY) // MINUTE_MS: failures for _, ts, failures in alerts}

    assert process_failures(0, 1, 2, 3, 3, 9) == {9: 5}
    assert process_failures(-1) == {3: 5, 9: 6}
    assert process_failures(3 * 24 * 60) == {3: 5, 9: 6}


def test_late_request_updates_unmatched_listen(inbox, resume):
    base_event = {"sessionId": 1, "itemInSession": 0, "page": "Play", "status": 200}
    append_events(inbox, LISTEN, [base_event | {"ts": MONDAY}])
    append_events(inbox, PAGE_VIEW, [base_event | {"ts": MONDAY + 5_001}])
    assert content(resume(patterns.listen_requests, Bronze)) == [
        (1, 0, MONDAY, None, None)
    ]

    append_events(inbox, PAGE_VIEW, [base_event | {"ts": MONDAY - 5_000}])
    table = resume(patterns.listen_requests, Bronze)
    assert content(table) == [(1, 0, MONDAY, MONDAY - 5_000, 200)]


def test_daily_counts_are_emitted_before_day_ends(inbox, resume):
    listen = {"userId": 1, "sessionId": 1, "ts": MONDAY}
    for count in (1, 2):
        append_messages(inbox, LISTEN, [message(listen, MONDAY)])
        table = resume(timely.daily_listens, ArchivedTopics)
        assert content(table) == [(1, date(2026, 3, 2), count)]
