"""The options of each command."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tonearm.cli import commands
from tonearm.plans.silver import FACTS
from tonearm.queries.index import QUERIES
from tonearm.schemas import SILVER_SCHEMAS
from tonearm.session import build_session
from tonearm.sources.tables import FILES_PER_BATCH
from tonearm.streaming.progress import ProgressLog


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command, in the given session or in a new one."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__}")
        return
    try:
        options.run(spark or _create_session_with_logging(options), options)
    except commands.UsageError as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        parser.exit(130, "Interrupted. Run the same command again to resume.\n")


def _create_session_with_logging(options: Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonearm").setLevel(logging.INFO)
    spark = build_session(f"tonearm {options.command}", dict(options.conf))
    spark.streams.addListener(ProgressLog())
    return spark


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tonearm", description="A Spark data lake for music-streaming events."
    )
    parser.set_defaults(files_per_batch=FILES_PER_BATCH)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *layers: str) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if layers:
            added.add_argument(
                "--lake", required=True, help="root folder or URI of the lake"
            )
        for layer in layers:
            added.add_argument(
                f"--{layer}", metavar="FOLDER", help=f"default: LAKE/{layer}"
            )
        return added

    _add_layer_commands(command)
    _add_maintenance_commands(command)

    query = command(commands.query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command `queries`"
    )
    query.add_argument(
        "--data", required=True, help="folder of the event and topic tables"
    )
    query.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, default=[], metavar="DATE"
    )
    query.add_argument("--output", help="versioned table to replace with the result")
    query.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _add_layer_commands(command: Callable[..., ArgumentParser]) -> None:
    run = command(commands.run, "bronze", "silver", "gold", "serving", "checkpoints")
    _add_topic_options(run)
    _add_database_option(run, "tonearm_serving")

    bronze = command(commands.bronze, "bronze", "quarantine", "checkpoints")
    _add_kinds_option(bronze)
    bronze.add_argument(
        "--validate", action="store_true", help="quarantine faulty messages"
    )
    _add_topic_options(bronze)
    _add_batch_options(bronze)

    repair = command(commands.repair, "quarantine", "repaired", "checkpoints")
    _add_kinds_option(repair)
    _add_batch_options(repair)

    silver = command(commands.silver, "bronze", "silver", "checkpoints")
    silver.add_argument(
        "--tables", nargs="+", choices=SILVER_SCHEMAS, default=list(SILVER_SCHEMAS)
    )
    _add_batch_options(silver)

    command(commands.snapshot, "bronze", "silver")
    command(commands.gold, "silver", "gold")
    _add_database_option(command(commands.serve, "gold", "serving"), "tonearm_serving")
    republish = command(
        commands.republish, "bronze", "silver", "gold", "serving", "checkpoints"
    )
    _add_database_option(republish, "tonearm_current")
    clickhouse = command(commands.clickhouse, "serving")
    clickhouse.add_argument(
        "--in-place", action="store_true", help="use the folders of republish"
    )
    _add_database_option(clickhouse, "tonearm_serving")

    models = command(commands.models, "bronze", "models")
    models.add_argument(
        "--sql", nargs="+", type=Path, default=[], help="folders of own models"
    )
    models.add_argument(
        "--select", nargs="+", default=[], help="only these and their inputs"
    )
    _add_database_option(models, "tonearm_models")

    live = command(commands.live, "bronze", "live", "checkpoints")
    live.add_argument("tables", nargs="+", choices=commands.LIVE_JOBS)
    _add_topic_options(live)
    _add_batch_options(live)


def _add_maintenance_commands(command: Callable[..., ArgumentParser]) -> None:
    fact_kinds = [kind.name for kind in FACTS.values()]
    _add_topic_options(command(commands.merge, "bronze", "silver"))
    _add_topic_options(command(commands.refresh, "bronze", "gold"))

    evolve = command(commands.evolve, "bronze", "checkpoints")
    evolve.add_argument("kind", choices=commands.EVENT_KINDS_BY_NAME)
    evolve.add_argument(
        "--add", metavar="FIELDS", help='such as "appVersion string, bitrate int"'
    )
    _add_topic_options(evolve)
    _add_batch_options(evolve)

    backfill = command(commands.backfill, "bronze", "silver")
    backfill.add_argument("kind", choices=fact_kinds)
    backfill.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    _add_topic_options(backfill)

    command(commands.compact, "silver").add_argument("kind", choices=fact_kinds)

    superseded = command(commands.superseded)
    superseded.add_argument("table", help="folder of a versioned table")
    superseded.add_argument(
        "--keep", type=int, default=2, help="versions to keep (default: 2)"
    )


def _add_kinds_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kinds",
        nargs="+",
        choices=commands.EVENT_KINDS_BY_NAME,
        default=list(commands.EVENT_KINDS_BY_NAME),
    )


def _add_topic_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="read the topics from Kafka"
    )
    source.add_argument(
        "--archive", metavar="FOLDER", help="read the topics from Parquet tables"
    )
    _add_key_value_option(parser, "--kafka-option", "an option of the Kafka connector")


def _add_batch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help='such as "1 minute": keep running instead of draining'
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in one batch",
    )


def _add_database_option(parser: ArgumentParser, default: str) -> None:
    parser.add_argument("--database", default=default, help=f"default: {default}")


def _add_key_value_option(parser: ArgumentParser, flag: str, meaning: str) -> None:
    def setting(text: str) -> tuple[str, str]:
        key, equals, value = text.partition("=")
        if not equals:
            raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
        return key, value

    parser.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )
