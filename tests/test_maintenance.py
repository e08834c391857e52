from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.awkward import GREATEST_LONG, write_edge_case_tables
from tests.builders import (
    get_file_mtimes,
    append_messages,
    events,
    message,
    to_epoch_ms,
)
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tonearm.jobs import compaction
from tonearm.jobs.backfill import backfill_dates, write_fact_by_date
from tonearm.jobs.merge import merge_listens
from tonearm.jobs.refresh import refresh_daily_listens, write_daily_listens
from tonearm.queries.definitions import load_definition
from tonearm.schemas import LISTEN, PAGE_VIEW
from tonearm.sources.tables import Bronze, read_silver
from tonearm.sources.topics import ArchivedTopics
from tonearm.storage.versions import VersionedTable
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.silver import conform

DAYS = [date(2026, 2, day) for day in (1, 2, 3, 4)]
TIMES = [to_epoch_ms(day.isoformat()) for day in DAYS]


def test_merge_inserts_new_listens_once_and_preserves_existing_rows(spark, lake):
    history = events(
        spark, LISTEN, "userId ts song", (1, 5, None), (1, 5, "b"), (1, None, "c")
    )
    incoming = events(
        spark, LISTEN, "userId ts song", (1, 5, "a"), (1, None, "a"), (2, 5, "d")
    )
    merge_listens(history, lake.silver, "stored")
    for _ in range(2):
        table = merge_listens(incoming, lake.silver, "inserted")
    assert collect_sorted_rows(
        table.read().select("userId", "ts", "song", "origin")
    ) == [
        (1, None, "c", "stored"),
        (1, 5, "b", "stored"),
        (2, 5, "d", "inserted"),
    ]


def test_refresh_counts_each_message_once_and_skips_unaffected_dates(
    spark, inbox, lake, monkeypatch
):
    history = events(
        spark, LISTEN, "userId sessionId ts", (1, 1, TIMES[0]), (1, 1, TIMES[1])
    )
    mart = write_daily_listens(history, lake.gold)
    (unaffected_dir,) = mart.folders([DAYS[1]])
    original_mtimes = get_file_mtimes(unaffected_dir)

    def append_and_refresh(*timestamps):
        listens = [
            message({"userId": 1, "sessionId": 1, "ts": ts}) for ts in timestamps
        ]
        append_messages(inbox, LISTEN, listens)
        return refresh_daily_listens(
            ArchivedTopics(spark, inbox).read(LISTEN), lake.gold
        )

    def fail_commit(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", fail_commit)
        append_and_refresh(TIMES[0])
    assert append_and_refresh() == [DAYS[0]]
    assert append_and_refresh(TIMES[0], TIMES[2]) == [DAYS[0], DAYS[2]]
    assert append_and_refresh() == []

    assert collect_sorted_rows(
        mart.read().select("event_date", "listen_count", "refreshed")
    ) == [
        (DAYS[0], 3, True),
        (DAYS[1], 1, False),
        (DAYS[2], 1, True),
    ]
    assert (mart.folders([DAYS[1]]), get_file_mtimes(unaffected_dir)) == (
        [unaffected_dir],
        original_mtimes,
    )
    with pytest.raises(FileExistsError):
        write_daily_listens(history, lake.gold)


def test_incremental_refreshes_match_single_refresh(spark, folders, inbox, lake):
    mart = write_daily_listens(Bronze(spark, folders["awkward"]).listens, lake.gold)
    for part in range(3):
        write_edge_case_tables(inbox, part, 3)
        refresh_daily_listens(ArchivedTopics(spark, inbox).read(LISTEN), lake.gold)
    sql = load_definition("gold_daily_incremental_refresh")
    assert_tables_equal(mart.read(), run_sql(folders["awkward"], sql))


def test_backfill_overwrites_only_partitions_in_date_range(spark, lake):
    def make_page_views(*timestamps):
        return events(spark, PAGE_VIEW, "userId ts", *[(1, ts) for ts in timestamps])

    table = write_fact_by_date(make_page_views(None, *TIMES), PAGE_VIEW, lake.silver)
    unaffected_dates = [None, DAYS[0], DAYS[3]]
    unaffected_dirs = sorted(table.folders(unaffected_dates))
    corrected_df = make_page_views(None, TIMES[1] - 1, TIMES[1], TIMES[2] - 1, TIMES[3])

    first_report, second_report = (
        collect_sorted_rows(
            backfill_dates(corrected_df, PAGE_VIEW, lake.silver, DAYS[1], DAYS[2])
        )
        for _ in range(2)
    )
    assert first_report == [
        (None, 1, 1),
        (DAYS[0], 1, 1),
        (DAYS[1], 1, 2),
        (DAYS[3], 1, 1),
    ]
    assert second_report == [
        (day, count_after, count_after) for day, _, count_after in first_report
    ]
    assert sorted(table.folders(unaffected_dates)) == unaffected_dirs
    with pytest.raises(ValueError):
        backfill_dates(corrected_df, PAGE_VIEW, lake.silver, DAYS[2], DAYS[1])


def test_compaction_writes_only_committed_rows_to_one_file_per_date(spark, inbox, lake):
    table_name = "fact_listen_events"
    for part in range(8):
        write_edge_case_tables(inbox, part, 8)
    with StreamGroup(lake.checkpoints) as streams:
        conform(
            streams, Bronze(spark, inbox, files_per_batch=1), lake.silver, [table_name]
        )
    committed_file = Path(min(get_file_mtimes(lake.silver)))
    expected = read_silver(spark, lake.silver, table_name).toArrow()
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )

    table = compaction.compact_by_date(
        read_silver(spark, lake.silver, table_name), lake.gold
    )
    assert_tables_equal(table.read().drop("event_date"), expected)
    assert set(
        collect_sorted_rows(
            compaction.summarize_partitions(table.read()).select("file_count")
        )
    ) == {(1,)}


@pytest.fixture
def appended(spark, lake):
    """Return a function that appends files of rows sharing a timestamp and reads the full table."""

    def append_rows(num_rows: int, num_files: int, ts: int | None = TIMES[0]):
        columns = [lit(ts).cast("long").alias("ts"), xxhash64("id").alias("noise")]
        spark.range(num_rows, numPartitions=num_files).select(columns).write.parquet(
            lake.silver, "append"
        )
        return spark.read.parquet(lake.silver)

    return append_rows


def test_compaction_splits_large_partition_into_files_near_target_size(lake, appended):
    (partition_dir,) = compaction.compact_by_date(
        appended(50_000, 20), lake.gold, 100_000
    ).folders()
    file_sizes = [Path(path).stat().st_size for path in get_file_mtimes(partition_dir)]
    assert len(file_sizes) == 4
    assert all(90_000 < size < 110_000 for size in file_sizes)


def test_small_file_overhead_does_not_inflate_compacted_file_count(lake, appended):
    table = compaction.compact_by_date(appended(40, 40), lake.gold, 10_000)
    assert len(table.read().inputFiles()) == 1
    assert table.read().count() == 40


def test_compaction_is_not_committed_when_rows_are_lost(lake, appended, monkeypatch):
    table = compaction.compact_by_date(appended(10, 2), lake.gold)
    monkeypatch.setattr(compaction, "_dealt_into_files", lambda df, *_: df.limit(14))
    with pytest.raises(compaction.CompactionError):
        compaction.compact_by_date(appended(5, 1), lake.gold)
    assert table.read().count() == 10


def test_incremental_compaction_rewrites_only_partitions_with_new_rows(lake, appended):
    appended(3, 1, None)
    appended(5, 2, TIMES[0])
    initial_df = appended(4, 2, TIMES[1])
    unaffected_dirs = compaction.compact_by_date(initial_df, lake.gold).folders(
        [DAYS[1]]
    )
    appended(1, 1, GREATEST_LONG)
    updated_df = appended(2, 1, TIMES[1] - 1)
    for _ in range(2):
        table = compaction.compact_by_date(updated_df, lake.gold)

    counts = collect_sorted_rows(table.read().groupBy("event_date").count())
    assert counts == [(None, 4), (DAYS[0], 7), (DAYS[1], 4)]
    assert (table.folders([DAYS[1]]), table.current().number) == (unaffected_dirs, 2)
    with pytest.raises(compaction.CompactionError, match="lack rows"):
        compaction.compact_by_date(initial_df, lake.gold)
