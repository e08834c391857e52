import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.builders import (
    get_file_mtimes,
    append_events,
    append_messages,
    events,
    message,
    make_records,
)
from tests.compare import collect_sorted_rows
from tonearm.schemas import AUTH, SILVER_SCHEMAS
from tonearm.sources.tables import Bronze, read_silver
from tonearm.sources.topics import ArchivedTopics
from tonearm.streaming.bronze import ingest
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.recovery import simulate_restarts
from tonearm.streaming.silver import conform

LOGIN_TABLES = ["dim_user", "fact_auth_events"]


def run_streams_to_completion(spark, bronze_path, lake, tables=tuple(SILVER_SCHEMAS)):
    with StreamGroup(lake.checkpoints) as streams:
        conform(streams, Bronze(spark, bronze_path), lake.silver, tables)
    return streams


def test_restart_reads_only_new_files_and_keeps_first_ingested_record(
    spark, inbox, lake
):
    append_events(
        inbox, AUTH, make_records("userId ts level", (1, 50, "paid"), (1, 40, "free"))
    )
    run_streams_to_completion(spark, inbox, lake, LOGIN_TABLES)
    first_mtimes = get_file_mtimes(lake.silver)

    append_events(
        inbox, AUTH, make_records("userId ts level", (1, 10, "trial"), (2, 10, None))
    )
    resumed = run_streams_to_completion(spark, inbox, lake, LOGIN_TABLES)
    second_mtimes = get_file_mtimes(lake.silver)
    run_streams_to_completion(spark, inbox, lake, LOGIN_TABLES)

    users = read_silver(spark, lake.silver, "dim_user").select("userId", "level")
    assert collect_sorted_rows(users) == [(1, "free"), (2, None)]
    assert [query.lastProgress.numInputRows for query in resumed.queries.values()] == [
        2,
        2,
    ]
    assert first_mtimes.items() < second_mtimes.items()
    assert get_file_mtimes(lake.silver) == second_mtimes


def test_simulate_restarts_reports_first_seen_run_per_user(spark, lake):
    users_by_run = [(1, 1, None), (), (1, 2)]
    batches = [events(spark, AUTH, "userId", *zip(users)) for users in users_by_run]
    assert collect_sorted_rows(simulate_restarts(batches, lake)) == [
        (1, 1, 3),
        (2, 3, 1),
    ]


def test_uncommitted_bronze_files_are_not_read(spark, inbox, lake):
    append_messages(inbox, AUTH, [message({"userId": 1})])
    with StreamGroup(lake.checkpoints) as streams:
        ingest(streams, ArchivedTopics(spark, inbox), lake.bronze, [AUTH])
    (committed_file,) = map(Path, get_file_mtimes(lake.bronze))
    shutil.copy(committed_file, committed_file.with_name("part-of-a-lost-task.parquet"))

    run_streams_to_completion(spark, lake.bronze, lake, LOGIN_TABLES)
    assert read_silver(spark, lake.silver, "fact_auth_events").count() == 1


def test_bronze_and_silver_run_concurrently_until_stopped(spark, inbox, lake):
    append_messages(inbox, AUTH, [])
    with StreamGroup(lake.checkpoints, "100 milliseconds") as streams:
        ingest(streams, ArchivedTopics(spark, inbox), lake.bronze, [AUTH])
        conform(streams, Bronze(spark, lake.bronze), lake.silver, LOGIN_TABLES)
        for user_id in (1, 2):
            append_messages(
                inbox, AUTH, [message({"userId": user_id}), message({"userId": 1})]
            )
            for query in streams.queries.values():
                query.processAllAvailable()
            assert read_silver(spark, lake.silver, "dim_user").count() == user_id
        streams.stop()
    assert read_silver(spark, lake.silver, "fact_auth_events").count() == 4


def test_stream_failure_stops_all_queries_and_propagates_error(spark, inbox, lake):
    def fail_batch(batch_df, batch_id):
        raise OSError("no space left")

    append_events(inbox, AUTH, [{"userId": 1}])
    with pytest.raises(StreamingQueryException, match="no space left"):
        with StreamGroup(lake.checkpoints, "100 milliseconds") as streams:
            conform(streams, Bronze(spark, inbox), lake.silver, LOGIN_TABLES)
            streams.for_each_batch(
                "failing", Bronze(spark, inbox).stream(AUTH), fail_batch
            )
    assert not any(query.isActive for query in streams.queries.values())
