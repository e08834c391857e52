"""Batch and streaming readers for Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.schemas import (
    AUTH,
    LISTEN,
    PAGE_VIEW,
    SILVER_SCHEMAS,
    STATUS_CHANGE,
    EventKind,
)
from tonearm.storage.appends import ParquetFolder
from tonearm.storage.files import Files, join

# Split a large backlog into micro-batches so that progress survives a restart.
FILES_PER_BATCH = 20_000
# By default, a file stream ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return the path of the `<name>.parquet` export if it exists, else the `<name>` directory."""
    export_path = join(base_dir, f"{name}.parquet")
    return export_path if Files(spark).exists(export_path) else join(base_dir, name)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first.

    If another stream writes to the directory, Spark reads only the committed files.
    """
    if Files(spark).is_file(path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class Bronze:
    """Reader for the four typed event tables. `files_per_batch` limits the micro-batch size."""

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def path(self, kind: EventKind) -> str:
        return table_path(self.spark, self.folder, kind.table)

    def read(self, kind: EventKind) -> DataFrame:
        return self.spark.read.schema(kind.schema).parquet(self.path(kind))

    def stream(self, kind: EventKind) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(kind), kind.schema, self.files_per_batch
        )

    @property
    def logins(self) -> DataFrame:
        return self.read(AUTH)

    @property
    def listens(self) -> DataFrame:
        return self.read(LISTEN)

    @property
    def page_views(self) -> DataFrame:
        return self.read(PAGE_VIEW)

    @property
    def plan_changes(self) -> DataFrame:
        return self.read(STATUS_CHANGE)


def read_silver(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a silver table using its declared schema."""
    return ParquetFolder(spark, join(base_dir, name), SILVER_SCHEMAS[name]).read()
