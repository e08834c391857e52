import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.builders import get_file_mtimes
from tests.compare import collect_sorted_rows
from tonearm.functions.clock import DAY_MS
from tonearm.storage.appends import KeyedFolder
from tonearm.storage.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from tonearm.storage.versions import VersionedTable, replace_table
from tonearm.streaming.upserts import upsert

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, n long")


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    df = days(spark, (None, 0), (MONDAY, 1), (TUESDAY, 2))
    return replace_table(df, str(tmp_path / "a table"), "day")


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    mtimes = get_file_mtimes(table.path)
    tuesday_folders = table.folders([TUESDAY])
    table.overwrite(days(spark, (MONDAY, 10)), [MONDAY, None])

    assert collect_sorted_rows(VersionedTable(spark, table.path).read()) == [
        (MONDAY, 10),
        (TUESDAY, 2),
    ]
    assert collect_sorted_rows(snapshot_df) == [(None, 0), (MONDAY, 1), (TUESDAY, 2)]
    assert table.folders([TUESDAY]) == tuesday_folders
    assert mtimes.items() <= get_file_mtimes(table.path).items()


def test_failed_or_uncommitted_write_is_not_visible_to_readers(spark, table):
    table.stage(days(spark, (MONDAY, 99)))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.overwrite(
            table.read().withColumn("n", raise_error("disk on fire").cast("long"))
        )
    assert collect_sorted_rows(table.read()) == [(None, 0), (MONDAY, 1), (TUESDAY, 2)]


def test_overwrite_rejects_rows_outside_listed_partitions(spark, table):
    with pytest.raises(ValueError, match="2026-01-06"):
        table.overwrite(days(spark, (TUESDAY, 5)), [MONDAY])


def test_later_commit_fails_on_concurrent_write_conflict(spark, table):
    staged_write = table.stage(days(spark, (MONDAY, 7)))
    VersionedTable(spark, table.path).overwrite(days(spark, (MONDAY, 8)))
    with pytest.raises(FileExistsError):
        table.commit(staged_write)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 8)]


def test_upsert_is_idempotent_per_batch_and_detects_lost_checkpoint(spark, table):
    for batch_id in (0, 1, 2, 2):
        upsert(
            VersionedTable(spark, table.path),
            days(spark, (MONDAY, 10)),
            add_up,
            batch_id,
        )
    assert collect_sorted_rows(table.read([MONDAY])) == [(MONDAY, 31)]
    with pytest.raises(ValueError, match="checkpoint"):
        upsert(table, days(spark, (MONDAY, 10)), add_up, 0)


def test_merge_by_key_leaves_unmatched_rows_unchanged(spark, tmp_path):
    table = replace_table(
        days(spark, (MONDAY, 1), (MONDAY, 1), (MONDAY, 2)), str(tmp_path), "day"
    )
    table.merge(
        days(spark, (MONDAY, 2), (TUESDAY, 3)), lambda rows: rows.distinct(), {}, ["n"]
    )
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, 1),
        (MONDAY, 1),
        (MONDAY, 2),
        (TUESDAY, 3),
    ]


def test_repeated_merges_do_not_accumulate_small_files(spark, table):
    for n in range(10, 14):
        table.merge(days(spark, (MONDAY, n)), lambda rows: rows, {}, ["n"])
    monday_df = table.read([MONDAY])
    assert (monday_df.count(), len(monday_df.inputFiles())) == (5, 2)


def test_superseded_folders_exclude_those_used_by_retained_versions(spark, table):
    original_folders = table.folders([MONDAY])
    table.overwrite(days(spark, (MONDAY, 2)), [MONDAY])
    assert table.superseded_folders(keep_versions=2) == []
    table.overwrite(days(spark, (MONDAY, 3)), [MONDAY])
    assert table.superseded_folders(keep_versions=2) == original_folders


def test_table_does_not_exist_before_first_commit(spark, tmp_path):
    df = days(spark, (MONDAY, 1))
    VersionedTable(spark, str(tmp_path), df.schema).stage(df)
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_keyed_folder_completes_interrupted_insert_on_retry(spark, tmp_path):
    df = days(spark, (None, None), (MONDAY, 1), (TUESDAY, 2))
    folder = KeyedFolder(spark, str(tmp_path), df.schema, ["day", "n"], time="n")
    folder.insert_unseen(df)
    # Simulate a killed job: some files are committed, but a finished task's output is still staged.
    staging_dir = tmp_path / "_temporary" / "0" / "task_202601010000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    shutil.move(max(get_file_mtimes(tmp_path)), staging_dir)
    assert folder.read().count() < df.count()

    folder.insert_unseen(df)
    recovered_mtimes = get_file_mtimes(tmp_path)
    folder.insert_unseen(df)
    assert collect_sorted_rows(folder.read()) == collect_sorted_rows(df)
    assert get_file_mtimes(tmp_path) == recovered_mtimes


def test_insert_reads_only_affected_date_partitions(spark, tmp_path):
    def make_timestamps_df(*values):
        return spark.createDataFrame(zip(values), "ts long")

    folder = KeyedFolder(
        spark, str(tmp_path), make_timestamps_df().schema, ["ts"], time="ts"
    )
    folder.insert_unseen(make_timestamps_df(*range(0, 20 * DAY_MS, DAY_MS)))
    target_partition = tmp_path / "storage_date=1970-01-03"
    # Deliberately corrupt the other partitions so that reading any of them fails the test.
    for path in (
        get_file_mtimes(tmp_path).keys() - get_file_mtimes(target_partition).keys()
    ):
        Path(path).write_text("not Parquet")
    folder.insert_unseen(make_timestamps_df(2 * DAY_MS, 2 * DAY_MS + 1))
    assert collect_sorted_rows(spark.read.parquet(str(target_partition))) == [
        (2 * DAY_MS,),
        (2 * DAY_MS + 1,),
    ]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def make_session_without_shared_storage(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_folder_setting_is_optional_only_in_local_mode():
    local_folder = shared_folder(make_session_without_shared_storage("local[2]"))
    assert Path(local_folder.removeprefix("file://")).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_session_without_shared_storage("yarn"))
