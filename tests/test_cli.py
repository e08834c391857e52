from pathlib import Path

import duckdb
import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import append_events, append_messages, message, to_epoch_ms
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tonearm.cli.commands import LIVE_JOBS
from tonearm.cli.parser import main
from tonearm.jobs.serving import split_by_type_range
from tonearm.plans.gold import MARTS, mart
from tonearm.queries.definitions import load_definition
from tonearm.queries.index import QUERIES
from tonearm.queries.trial import scratch_database_name
from tonearm.schemas import LISTEN
from tonearm.sources.tables import read_silver
from tonearm.storage.versions import VersionedTable


@pytest.fixture
def tonearm(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_layer_commands_run_end_to_end_from_topics_to_serving(
    spark, tonearm, folders, tmp_path, capsys
):
    data_dir = folders["small"]
    database = scratch_database_name()
    lake_args = ["--lake", tmp_path]
    gold_args = ["--gold", tmp_path / "elsewhere"]
    tonearm("bronze", *lake_args, "--archive", data_dir)
    tonearm("silver", *lake_args)
    tonearm("gold", *lake_args, *gold_args)
    tonearm("serve", *lake_args, *gold_args, "--database", database)
    served = spark.table(f"{database}.daily_user_listen_counts")
    assert_tables_equal(served, run_sql(data_dir, load_definition("lake_end_to_end")))
    assert not (tmp_path / "gold").exists()

    capsys.readouterr()
    tonearm("clickhouse", *lake_args, "--database", "music")
    (table_dir,) = VersionedTable(
        spark, f"{tmp_path}/serving/event_status_grouping"
    ).folders()
    assert (
        "CREATE OR REPLACE TABLE `music`.`event_status_grouping` "
        "(`status` Nullable(UInt16), `event_count` Nullable(UInt32)) "
        f"ENGINE = HDFS('file:{table_dir}/*.parquet', 'Parquet');"
    ) in capsys.readouterr().out.splitlines()

    tonearm("compact", "auth", *lake_args)
    logins_path = f"{tmp_path}/silver/fact_auth_events"
    compacted = VersionedTable(spark, f"{logins_path}_compacted").read()
    assert_tables_equal(compacted.drop("event_date"), spark.read.parquet(logins_path))

    table_path = f"{tmp_path}/serving/conversion_rates"
    initial_dirs = VersionedTable(spark, table_path).folders()
    tonearm("serve", *lake_args, *gold_args, "--database", database)
    capsys.readouterr()
    tonearm("superseded", table_path, "--keep", 1)
    assert capsys.readouterr().out.split() == sorted(initial_dirs)


def test_direct_reads_of_gold_and_in_place_serving_return_only_latest_run(
    spark, tonearm, inbox, lake, tmp_path, capsys
):
    database = scratch_database_name()
    lake_args = ["--lake", tmp_path / "lake"]
    for part in range(2):
        write_edge_case_tables(inbox, part, 2)
        tonearm("republish", *lake_args, "--bronze", inbox, "--database", database)
        assert not spark.table(f"{database}.conversion_rates").isEmpty()

    def read_with_duckdb(path: str):
        return duckdb.read_parquet(f"{path}/*.parquet").to_arrow_table()

    for name in MARTS:
        stored = spark.read.parquet(f"{lake.gold}/{name}")
        assert_tables_equal(
            stored, mart(name, lambda table: read_silver(spark, lake.silver, table))
        )
        assert_tables_equal(read_with_duckdb(f"{lake.gold}/{name}"), stored)
        served = read_with_duckdb(f"{lake.serving}/current/{name}")
        assert_tables_equal(served, split_by_type_range(stored)[0])
        assert_tables_equal(served, spark.table(f"{database}.{name}"))
    tonearm("clickhouse", *lake_args, "--in-place")
    assert (
        f"{lake.serving}/current/conversion_rates/*.parquet" in capsys.readouterr().out
    )


def test_compaction_preserves_backfilled_rows(spark, tonearm, inbox, lake, tmp_path):
    listen = {"userId": 1, "ts": to_epoch_ms("2026-02-01")}
    lake_args = ["--lake", tmp_path / "lake"]
    append_events(inbox, LISTEN, [listen])
    append_messages(inbox, LISTEN, [message(listen | {"userId": 2})])
    tonearm("silver", *lake_args, "--bronze", inbox, "--tables", "fact_listen_events")
    tonearm("compact", "listen", *lake_args)
    tonearm("backfill", "listen", *lake_args, "--bronze", inbox, "--archive", inbox)
    tonearm("compact", "listen", *lake_args)
    backfilled = VersionedTable(
        spark, f"{lake.silver}/fact_listen_events_by_date"
    ).read()
    assert collect_sorted_rows(backfilled.select("userId")) == [(1,), (2,)]


def test_repair_writes_usable_bronze_from_quarantined_messages(
    spark, tonearm, folders, tmp_path
):
    data_dir = folders["awkward"]
    lake_args = ["--lake", tmp_path]
    tonearm("bronze", *lake_args, "--archive", data_dir, "--validate")
    for _ in range(2):
        tonearm("repair", *lake_args)
    tonearm("snapshot", *lake_args, "--bronze", tmp_path / "repaired")
    listens = spark.read.parquet(f"{tmp_path}/silver/fact_listen_events").select(
        "ts", "userId"
    )
    sql = "SELECT ts, userId FROM ${bronze_repair} WHERE topic = 'listen_topic' AND userId NOTNULL"
    assert_tables_equal(listens, run_sql(data_dir, sql))
    assert not listens.isEmpty()


def test_all_live_tables_run_in_one_job(spark, tonearm, folders, tmp_path):
    data_dir = folders["small"]
    tonearm(
        "live",
        *LIVE_JOBS,
        "--lake",
        tmp_path,
        "--bronze",
        data_dir,
        "--archive",
        data_dir,
    )
    assert {path.parent.name for path in tmp_path.glob("live/*/table")} == set(
        LIVE_JOBS
    )
    visits = VersionedTable(spark, str(tmp_path / "live" / "visits" / "table")).read()
    assert_tables_equal(
        visits.drop("shard"),
        run_sql(data_dir, load_definition("inactivity_sessions_stream")),
    )


def test_maintenance_commands_bootstrap_from_bronze_then_apply_topic_events(
    spark, tonearm, folders, tmp_path
):
    data_dir = folders["awkward"]
    base_args = ["--lake", tmp_path, "--bronze", data_dir]
    archive_args = ["--archive", data_dir]
    date_args = ["--dates", "2026-02-01", "2026-02-15"]
    for command, extra_args in (
        (["merge"], []),
        (["refresh"], []),
        (["backfill", "page_view"], date_args),
    ):
        tonearm(*command, *base_args)
        tonearm(*command, *base_args, *archive_args, *extra_args)

    merged = spark.read.parquet(str(tmp_path / "silver" / "unique_listens")).drop(
        "storage_date"
    )
    daily = VersionedTable(spark, f"{tmp_path}/gold/daily_listens").read()
    page_views = VersionedTable(
        spark, f"{tmp_path}/silver/fact_page_view_events_by_date"
    ).read()
    assert_tables_equal(
        merged, run_sql(data_dir, load_definition("fact_listens_merge"))
    )
    assert_tables_equal(
        daily, run_sql(data_dir, load_definition("gold_daily_incremental_refresh"))
    )
    expected_counts = run_sql(
        data_dir, "SELECT event_date, rows_after FROM ${silver_backfill_dates}"
    )
    assert collect_sorted_rows(
        page_views.groupBy("event_date").count()
    ) == collect_sorted_rows(expected_counts)


def test_query_command_accepts_dates_and_writes_output(
    spark, tonearm, folders, tmp_path
):
    query_args = ["query", "daily_listens_forecast", "--data", folders["small"]]
    tonearm(*query_args, "--dates", "2026-01-05", "--output", tmp_path)
    (first_day,), *_ = collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read().select("event_date")
    )
    assert first_day.isoformat() == "2026-01-05"


def test_every_query_is_listed_with_description(tonearm, capsys):
    tonearm("queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_query_is_documented():
    markdown = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in QUERIES if f"`{name}`" not in markdown] == []
