"""CLI command handlers. Each handler's docstring is used as its command's help text."""

import inspect
from argparse import Namespace
from dataclasses import fields, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tonearm.jobs.backfill import backfill_dates, write_fact_by_date
from tonearm.jobs.compaction import compact_by_date
from tonearm.jobs.end_to_end import refresh_serving_tables, run_lake_pipeline
from tonearm.jobs.gold import build_marts
from tonearm.jobs.merge import merge_listens
from tonearm.jobs.refresh import refresh_daily_listens, write_daily_listens
from tonearm.jobs.serving import (
    build_clickhouse_ddl,
    summarize_published_marts,
    publish_marts,
)
from tonearm.jobs.silver import write_snapshot
from tonearm.lake import Lake
from tonearm.models import project
from tonearm.plans.gold import MARTS
from tonearm.plans.silver import fact_fields
from tonearm.queries.index import QUERIES
from tonearm.schemas import EVENT_KINDS, LISTEN
from tonearm.sources.tables import Bronze, read_silver
from tonearm.sources.topics import ArchivedTopics, KafkaTopics, Topics, decode
from tonearm.storage.files import join
from tonearm.storage.versions import VersionedTable, replace_table
from tonearm.streaming import enrichment, patterns, summaries, timely
from tonearm.streaming.bronze import ingest, ingest_repaired, ingest_validated
from tonearm.streaming.evolution import EvolvingBronze, migrate
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.silver import conform

EVENT_KINDS_BY_NAME = {kind.name: kind for kind in EVENT_KINDS}


class UsageError(Exception):
    """Raised when a command's options are invalid or incompatible."""


def _resolve_lake(options: Namespace) -> Lake:
    overrides = {
        layer.name: getattr(options, layer.name, None) for layer in fields(Lake)
    }
    return replace(
        Lake.at(options.lake),
        **{name: path for name, path in overrides.items() if path},
    )


def _create_bronze(spark: SparkSession, options: Namespace) -> Bronze:
    return Bronze(spark, _resolve_lake(options).bronze, options.files_per_batch)


def _has_topic_source(options: Namespace) -> bool:
    return bool(options.brokers or options.archive)


def _create_topic_source(spark: SparkSession, options: Namespace) -> Topics:
    if options.brokers:
        return KafkaTopics(spark, options.brokers, dict(options.kafka_option))
    if options.archive:
        return ArchivedTopics(spark, options.archive, options.files_per_batch)
    raise UsageError("this job reads the topics: give --brokers or --archive")


# Maps each live table to its streaming job and the factories for that job's sources.
LIVE_JOBS = {
    "deduped_listens": (timely.dedupe_listens, [_create_topic_source]),
    "time_dimension": (timely.time_dimension, [_create_topic_source]),
    "daily_listens": (timely.daily_listens, [_create_topic_source]),
    "song_play_counts": (summaries.song_play_counts, [_create_bronze]),
    "page_error_windows": (summaries.page_error_windows, [_create_bronze]),
    "current_users": (summaries.current_users, [_create_bronze, _create_topic_source]),
    "visits": (patterns.visits, [_create_bronze]),
    "login_alerts": (patterns.login_alerts, [_create_bronze]),
    "listen_requests": (patterns.listen_requests, [_create_bronze]),
    "enriched_listens": (
        enrichment.enrich_listens,
        [_create_bronze, _create_topic_source],
    ),
}


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the pipeline once, from the topics through bronze, silver and gold to serving."""
    run_lake_pipeline(
        _create_topic_source(spark, options), _resolve_lake(options), options.database
    )


def bronze(spark: SparkSession, options: Namespace) -> None:
    """Stream the topics into typed bronze tables."""
    lake = _resolve_lake(options)
    topics = _create_topic_source(spark, options)
    kinds = [EVENT_KINDS_BY_NAME[name] for name in options.kinds]
    with StreamGroup(lake.checkpoints, options.interval) as streams:
        if options.validate:
            ingest_validated(streams, topics, lake.bronze, lake.quarantine, kinds)
        else:
            ingest(streams, topics, lake.bronze, kinds)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Stream repairable quarantined messages into a separate set of bronze tables."""
    lake = _resolve_lake(options)
    quarantine = ArchivedTopics(spark, lake.quarantine, options.files_per_batch)
    with StreamGroup(lake.checkpoints, options.interval) as streams:
        ingest_repaired(
            streams,
            quarantine,
            lake.repaired,
            [EVENT_KINDS_BY_NAME[name] for name in options.kinds],
        )


def silver(spark: SparkSession, options: Namespace) -> None:
    """Stream bronze events into the silver fact and dimension tables."""
    lake = _resolve_lake(options)
    with StreamGroup(lake.checkpoints, options.interval) as streams:
        conform(streams, _create_bronze(spark, options), lake.silver, options.tables)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Batch-write the fact and dimension tables from a bronze snapshot to a new folder."""
    write_snapshot(_create_bronze(spark, options), _resolve_lake(options).silver)


def gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the eight marts from silver."""
    lake = _resolve_lake(options)
    build_marts(spark, lake.silver, lake.gold)


def serve(spark: SparkSession, options: Namespace) -> None:
    """Publish the marts as typed external tables."""
    lake = _resolve_lake(options)
    publish_marts(spark, lake.gold, lake.serving, options.database)
    summarize_published_marts(spark, lake.serving, options.database).show(
        truncate=False
    )


def republish(spark: SparkSession, options: Namespace) -> None:
    """Propagate new bronze events through silver and gold to serving folders with fixed paths."""
    refresh_serving_tables(spark, _resolve_lake(options), options.database)


def clickhouse(spark: SparkSession, options: Namespace) -> None:
    """Print the DDL for ClickHouse tables backed by the published marts."""
    folder = _resolve_lake(options).serving
    for name in MARTS:
        print(
            build_clickhouse_ddl(
                spark, folder, options.database, name, options.in_place
            )
        )


def models(spark: SparkSession, options: Namespace) -> None:
    """Build the SQL models as views and tables."""
    all_models = project.load_models(*options.sql)
    if unknown := set(options.select) - all_models.keys():
        raise UsageError(f"no such model: {', '.join(sorted(unknown))}")
    selected_models = project.select(all_models, options.select or all_models)
    project.build(
        _create_bronze(spark, options),
        selected_models,
        options.database,
        _resolve_lake(options).models,
    )


def live(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming jobs that update the selected live tables."""
    lake = _resolve_lake(options)
    with StreamGroup(lake.checkpoints, options.interval) as streams:
        for name in options.tables:
            job, source_factories = LIVE_JOBS[name]
            job(
                streams,
                *[factory(spark, options) for factory in source_factories],
                join(lake.live, name),
            )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge listens into a deduplicated fact table from the topic, if given, or from bronze."""
    path = join(_resolve_lake(options).silver, "unique_listens")
    if _has_topic_source(options):
        merge_listens(
            decode(_create_topic_source(spark, options).read(LISTEN), LISTEN),
            path,
            "inserted",
        )
    else:
        merge_listens(_create_bronze(spark, options).listens, path, "stored")


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh the daily listen mart from the topic, if given, or build it from bronze."""
    folder = join(_resolve_lake(options).gold, "daily_listens")
    if _has_topic_source(options):
        refresh_daily_listens(_create_topic_source(spark, options).read(LISTEN), folder)
    else:
        write_daily_listens(_create_bronze(spark, options).listens, folder)


def evolve(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic into a bronze table with schema evolution, and backfill the added fields."""
    lake = _resolve_lake(options)
    topics = _create_topic_source(spark, options)
    kind = EVENT_KINDS_BY_NAME[options.kind]
    added_fields = StructType.fromDDL(options.add) if options.add else StructType()
    if not isinstance(added_fields, StructType):
        raise UsageError("--add takes names with their types")
    migrate(topics, kind, added_fields, lake.bronze, lake.checkpoints)
    if options.interval:
        with StreamGroup(lake.checkpoints, options.interval) as streams:
            EvolvingBronze(spark, lake.bronze, kind).ingest(streams, topics)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Write a date-partitioned fact table, or backfill a date range, from bronze and an optional topic."""
    kind = EVENT_KINDS_BY_NAME[options.kind]
    path = join(_resolve_lake(options).silver, f"fact_{kind.table}_by_date")
    required_fields = fact_fields(kind)
    events = _create_bronze(spark, options).read(kind).select(*required_fields)
    if _has_topic_source(options):
        events = events.unionByName(
            decode(
                _create_topic_source(spark, options).read(kind), kind, required_fields
            )
        )
    if options.dates:
        backfill_dates(events, kind, path, *options.dates)
    else:
        write_fact_by_date(events, kind, path)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a streaming fact table into large files, partitioned by date."""
    folder = _resolve_lake(options).silver
    name = f"fact_{EVENT_KINDS_BY_NAME[options.kind].table}"
    compact_by_date(read_silver(spark, folder, name), join(folder, f"{name}_compacted"))


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a versioned table that its latest versions no longer reference."""
    for folder in VersionedTable(spark, options.table).superseded_folders(options.keep):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query against a data folder, and show or save its result."""
    query_fn = QUERIES[options.name]
    num_date_params = len(inspect.signature(query_fn).parameters) - 2
    if options.dates and len(options.dates) != num_date_params:
        raise UsageError(f"{options.name} takes {num_date_params} date(s)")
    result_df = query_fn(spark, options.data, *options.dates)
    if options.output:
        replace_table(result_df, options.output)
    else:
        result_df.show(options.rows, truncate=40)
