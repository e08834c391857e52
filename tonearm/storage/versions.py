"""Atomic overwrite of a Parquet table or a subset of its partitions.

Overwriting a directory in place exposes empty or partial data to readers, and a crash leaves it in
that state. Instead, each write goes to a new directory and is committed by creating a numbered
manifest that lists the table's data directories:

    table/data/write=<id>/<partition>=<value>/*.parquet
    table/_versions/<number>.json

Files are immutable, so readers keep a consistent snapshot for as long as they need it.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.operators.pruning import PruningSplit, split_by_batch_keys
from tonearm.session import WRITE_SETTINGS, default_settings, listing_settings
from tonearm.storage.files import Files, join
from tonearm.storage.scratch import cached

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
_COPIED_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Version:
    """A table snapshot. `progress` records how much input the writer has processed."""

    number: int
    schema: dict
    partition_by: str | None
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table that supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        """Open a table. If `schema` is given, a missing table is created on the first commit.

        Partition values must be dates, numbers or simple strings.
        """
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self._data = join(path, "data")
        self._version = Version(
            0, (schema or StructType()).toNullable().jsonValue(), partition_by
        )
        if self.current().number == 0 and schema is None:
            raise FileNotFoundError(f"No table has been committed at {path}")

    def current(self) -> Version:
        """Return the latest version, using O(log n) existence checks and no directory listing."""
        number, step = self._version.number, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._version.number:
            self._version = self._load(number)
        return self._version

    def folders(
        self, partitions: Sequence[object] | None = None, version: Version | None = None
    ) -> list[str]:
        """Return data directories, defaulting to all partitions of the latest version."""
        folders = (version or self.current()).folders
        selected = (
            folders.keys() if partitions is None else _partition_names(partitions)
        )
        return [
            join(self._data, folder)
            for name, folder in folders.items()
            if name in selected
        ]

    def read(
        self, partitions: Sequence[object] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the table, defaulting to all partitions of the latest version."""
        version = version or self.current()
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        folders = self.folders(partitions, version)
        if folders and version.partition_by:
            reader = reader.option("basePath", self._data)
        with default_settings(self.spark, listing_settings(self.spark)):
            return reader.parquet(*folders).select(*schema.names)

    def split(
        self, partitions: Sequence[object], updates: DataFrame, keys: Sequence[str]
    ) -> PruningSplit:
        """Split `partitions` into rows that may match `updates` on `keys` and unchanged rows."""
        existing = self.read(partitions)
        candidates, unchanged = split_by_batch_keys(
            existing, updates, keys, updates.count()
        )
        # Coalesce so that small files from earlier updates do not accumulate.
        return PruningSplit(
            candidates,
            unchanged.coalesce(1 + existing.count() // _COPIED_ROWS_PER_TASK),
        )

    def stage(
        self,
        df: DataFrame,
        partitions: Sequence[object] | None = None,
        staged: Version | None = None,
    ) -> Version:
        """Stage `df` as the new contents of `partitions`, or of the whole table.

        The data is invisible to readers until the returned version is committed. Pass that version
        back as `staged` to amend it first. Listed partitions with no rows are dropped, new
        partitions are created as needed, and all other partitions are left untouched.
        """
        if staged is None:
            current = self.current()
            staged = replace(current, number=current.number + 1, progress={})
        if partitions is None:
            staged = replace(
                staged, schema=df.schema.toNullable().jsonValue(), folders={}
            )
        written = self._write(
            df.to(StructType.fromJson(staged.schema)), staged.partition_by
        )
        replaced = _partition_names(partitions or ())
        retained = {
            name: folder
            for name, folder in staged.folders.items()
            if name not in replaced
        }
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"Rows fall into partitions that are not replaced: {sorted(conflicts)}"
            )
        return replace(staged, folders=retained | written)

    def commit(self, staged: Version) -> None:
        """Publish a staged version. Fail if another version was committed after it was staged."""
        self._files.publish_text(
            self._version_file(staged.number), json.dumps(asdict(staged))
        )
        self._version = staged
        logger.info("%s is at version %d", self.path, staged.number)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Sequence[object] | None = None,
        progress: Mapping[str, int] | None = None,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Stage and commit `df`, recording the writer's `progress` in the same commit.

        `unchanged` holds existing rows from the same partitions to copy without a shuffle.
        """
        if partition_by := self._version.partition_by:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", partition_by)
        if unchanged is not None:
            df = df.unionByName(unchanged)
        self.commit(replace(self.stage(df, partitions), progress=dict(progress or {})))

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, int],
        keys: Sequence[str] = (),
    ) -> list:
        """Merge `updates` into the table and return the affected partition values.

        `updates` holds rows as they would be stored in an empty table. `merge_fn` receives their
        union with the existing rows of the affected partitions and returns the merged rows. If it
        processes each key independently, pass `keys` so that rows with other keys are copied
        without a shuffle. This helps when partitions are much larger than the updates.
        """
        with cached(updates):
            affected = partition_values(updates, self._version.partition_by)
            if not affected:
                return []
            candidates, unchanged = (
                self.split(affected, updates, keys)
                if keys
                else (self.read(affected), None)
            )
            self.overwrite(
                merge_fn(candidates.unionByName(updates)),
                affected,
                progress,
                unchanged=unchanged,
            )
        return affected

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List committed directories unused by the last `keep_versions` versions, for cleanup."""
        latest = self.current().number
        min_retained = max(1, latest - keep_versions + 1)

        def get_folders(versions: range) -> set[str]:
            return {
                path for n in versions for path in self.folders(version=self._load(n))
            }

        return sorted(
            get_folders(range(1, min_retained))
            - get_folders(range(min_retained, latest + 1))
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> dict[str, str]:
        folder = f"write=w{uuid.uuid4().hex}"
        path = join(self._data, folder)
        if partition_by is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: folder}
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.parquet(path, partitionBy=partition_by)
        prefix = f"{partition_by}="
        partition_dirs = [
            name for name in self._files.names(path) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): join(folder, name) for name in partition_dirs
        }

    def _version_file(self, number: int) -> str:
        return join(self.path, "_versions", f"{number}.json")

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._files.read_text(self._version_file(number))))


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> VersionedTable:
    """Overwrite the table at `path` with `df`, creating the table if it does not exist."""
    table = VersionedTable(df.sparkSession, path, df.schema, partition_by)
    table.overwrite(df)
    return table


def partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct partition values. There is one per directory, so the list is small."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def _partition_names(values: Sequence[object]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}
