"""Register Parquet directories as external tables in the session catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tonearm.storage.files import Files
from tonearm.storage.versions import VersionedTable


def quote_identifier(*parts: str) -> str:
    """Quote a database or table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {quote_literal(Files(spark).qualified(path))}"


def ensure_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database at `path` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {_location_clause(spark, path)}"
    )


def create_or_repoint_table(
    spark: SparkSession, database: str, table_name: str, schema: StructType, path: str
) -> None:
    """Create or update `database.table_name` as an external Parquet table at `path`.

    An existing table's location is changed in one atomic catalog update, so it is never missing
    or partially updated. The table is dropped and recreated only if its schema has changed.
    """
    qualified_name = quote_identifier(database, table_name)
    location = _location_clause(spark, path)
    nullable_schema = schema.toNullable()
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        if (
            spark.table(qualified_name).schema.simpleString()
            == nullable_schema.simpleString()
        ):
            spark.sql(f"ALTER TABLE {qualified_name} SET {location}")
            spark.catalog.refreshTable(qualified_name)
            return
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({nullable_schema.toDDL()}) USING parquet {location}"
    )


def declare_table(
    spark: SparkSession, database: str, table_name: str, schema: StructType, path: str
) -> None:
    """Create an external Parquet table at `path`, or refresh an existing table's file listing."""
    qualified_name = quote_identifier(database, table_name)
    if spark.catalog.tableExists(qualified_name):
        spark.catalog.refreshTable(qualified_name)
    else:
        create_or_repoint_table(spark, database, table_name, schema, path)


def register(table: VersionedTable, database: str, name: str) -> None:
    """Register the current version of an unpartitioned table as `database.name`."""
    version = table.current()
    (path,) = table.folders(version=version)
    create_or_repoint_table(
        table.spark, database, name, StructType.fromJson(version.schema), path
    )
