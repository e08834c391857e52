"""Load and build a folder of SQL models.

Each model is a single Spark SQL `SELECT` in a file named after the model. Models in `staging` are
materialized as views and those in `marts` as tables. A `{name}` placeholder references a bronze
table or another model. Escape literal braces by doubling them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import NumericType

from tonearm.concurrency import run_concurrently
from tonearm.operators.joins import union_all
from tonearm.schemas import EVENT_KINDS
from tonearm.sources.tables import Bronze
from tonearm.storage.catalog import (
    ensure_database,
    create_or_repoint_table,
    register,
    quote_identifier,
)
from tonearm.storage.files import join
from tonearm.storage.versions import replace_table

_MATERIALIZED_BY_FOLDER = {"staging": "view", "marts": "table"}
_SOURCES = {kind.table: kind for kind in EVENT_KINDS}


@dataclass(frozen=True)
class Model:
    """A `SELECT` statement and its materialization: 'view' or 'table'."""

    sql: str
    materialized: str

    @property
    def inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


def load_models(*extra_folders: Traversable) -> dict[str, Model]:
    """Load the built-in models, then add or override models from `extra_folders`."""
    models = {}
    for root in (files(__package__), *extra_folders):
        for folder, materialized in _MATERIALIZED_BY_FOLDER.items():
            entries = (root / folder).iterdir() if (root / folder).is_dir() else ()
            for entry in sorted(entries, key=lambda entry: entry.name):
                if entry.name.endswith(".sql"):
                    sql = entry.read_text(encoding="utf-8")
                    models[entry.name.removesuffix(".sql")] = Model(sql, materialized)
    for name, model in models.items():
        if name in _SOURCES:
            raise ValueError(f"Model {name} has the name of a bronze table")
        if unknown_inputs := model.inputs - models.keys() - _SOURCES.keys():
            raise ValueError(
                f"Model {name} selects from unknown {sorted(unknown_inputs)}"
            )
    return models


def select(models: Mapping[str, Model], names: Iterable[str]) -> dict[str, Model]:
    """Return the named models and all upstream models they depend on."""
    selected, pending = {}, set(names)
    while pending:
        name = pending.pop()
        selected[name] = models[name]
        pending |= models[name].inputs - _SOURCES.keys() - selected.keys()
    return selected


def preview(bronze: Bronze, models: Mapping[str, Model], name: str) -> DataFrame:
    """Compute a model directly from bronze without writing or registering anything."""
    if name in _SOURCES:
        return bronze.read(_SOURCES[name])
    input_dfs = {
        upstream: preview(bronze, models, upstream) for upstream in models[name].inputs
    }
    return bronze.spark.sql(models[name].sql, **input_dfs)


def build(
    bronze: Bronze, models: Mapping[str, Model], database: str, output_dir: str
) -> None:
    """Register the bronze sources in `database`, then create or replace all views and tables.

    Independent models are built concurrently. Tables are written under `output_dir`.
    """
    spark = bronze.spark

    def build_relation(name: str) -> None:
        if kind := _SOURCES.get(name):
            create_or_repoint_table(
                spark, database, name, kind.schema, bronze.path(kind)
            )
            return
        model = models[name]
        query = model.sql.format(
            **{
                upstream: quote_identifier(database, upstream)
                for upstream in model.inputs
            }
        )
        if model.materialized == "view":
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database, name)} AS\n{query}"
            )
        else:
            register(
                replace_table(spark.sql(query), join(output_dir, name)), database, name
            )

    sorter = TopologicalSorter({name: model.inputs for name, model in models.items()})
    sorter.prepare()
    ensure_database(spark, database, output_dir)
    while sorter.is_active():
        ready = sorter.get_ready()
        run_concurrently(spark, build_relation, ready)
        sorter.done(*ready)


def build_summary(
    spark: SparkSession, models: Mapping[str, Model], database: str
) -> DataFrame:
    """Return each built model's row count and, for tables, a checksum.

    The checksum is the sum of the last column, or null if that column is not numeric.
    """

    def summarize_model(name: str) -> DataFrame:
        df = spark.table(quote_identifier(database, name))
        materialized = models[name].materialized
        has_checksum = materialized == "table" and isinstance(
            df.schema[-1].dataType, NumericType
        )
        checksum = F.sum(df.columns[-1]) if has_checksum else lit(None)
        return df.agg(
            lit(name).alias("model"),
            lit(materialized).alias("materialized"),
            count("*").alias("row_count"),
            checksum.cast("double").alias("total"),
        )

    return union_all(run_concurrently(spark, summarize_model, models))
