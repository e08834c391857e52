"""Exactly-once upserts of streaming micro-batches into a versioned table.

The table commits each batch's query ID and batch ID together with its rows, so replayed batches
can be detected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonearm.storage.files import join
from tonearm.storage.scratch import cached
from tonearm.storage.versions import VersionedTable

Transform = Callable[[DataFrame], DataFrame]

# Spark stores the query ID in the checkpoint and sets it on the thread that processes each batch.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_LAYER = "layer"


def get_sharded_table(
    template_df: DataFrame, job_dir: str, shard_col: str = "shard"
) -> VersionedTable:
    """Return the table at `job_dir/table` with `template_df`'s schema, partitioned by `shard_col`."""
    return VersionedTable(
        template_df.sparkSession, join(job_dir, "table"), template_df.schema, shard_col
    )


def build_batch_progress(table: VersionedTable, batch_id: int) -> dict[str, int]:
    """Return the `{query ID: batch ID}` progress to commit with a batch of the current query."""
    return {
        table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        or "no stream": batch_id
    }


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch of the current query is already committed to the table.

    A query can only replay its latest batch. An earlier batch ID or a different query ID means the
    checkpoint was lost. Neither skipping nor applying the batch is then safe, so raise ValueError.
    """
    committed = table.current().progress
    incoming = build_batch_progress(table, batch_id)
    if committed and (
        committed.keys() != incoming.keys() or batch_id < max(committed.values())
    ):
        raise ValueError(
            f"{table.path} holds batch {committed} but was offered batch {incoming}: "
            "restore the stream's checkpoint, or write to a new folder"
        )
    return committed == incoming


def upsert(
    table: VersionedTable,
    changes_df: DataFrame,
    combine: Transform,
    batch_id: int,
    keys: Sequence[str] = (),
) -> None:
    """Upsert `changes_df` with `VersionedTable.merge` semantics, skipping replayed batches."""
    if is_batch_applied(table, batch_id):
        return
    if table.folders():
        table.merge(changes_df, combine, build_batch_progress(table, batch_id), keys)
    else:
        table.overwrite(changes_df, [], build_batch_progress(table, batch_id))


class LayeredTable:
    """An LSM-style keyed table where each batch writes only its changed keys as a new layer.

    `combine` reduces the rows for each key to one and merges the layers on read. Its result must
    not depend on how the rows are batched. Each write compacts preceding layers that are at most
    twice the new layer's accumulated size, so both the layer count and the number of rewrites per
    row grow logarithmically.
    """

    def __init__(self, layers: VersionedTable, combine: Transform):
        self.layers = layers
        self._combine = combine

    @classmethod
    def for_rows(
        cls, template_df: DataFrame, job_dir: str, combine: Transform
    ) -> "LayeredTable":
        """Open a new or existing table at `job_dir/table` for rows with `template_df`'s schema."""
        return cls(
            get_sharded_table(template_df.withColumn(_LAYER, lit(0)), job_dir, _LAYER),
            combine,
        )

    @classmethod
    def existing(
        cls, spark: SparkSession, job_dir: str, combine: Transform
    ) -> "LayeredTable":
        return cls(VersionedTable(spark, join(job_dir, "table")), combine)

    def read(self) -> DataFrame:
        version = self.layers.current()
        df = self.layers.read(version=version).drop(_LAYER)
        return self._combine(df) if len(version.folders) > 1 else df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of the current query, skipping it if already committed."""
        if not is_batch_applied(self.layers, batch_id):
            self.add(batch_df, build_batch_progress(self.layers, batch_id))

    def add(self, df: DataFrame, progress: Mapping[str, int]) -> None:
        version = self.layers.current()
        with cached(self._combine(df)) as changes_df:
            row_count, layers_to_compact = changes_df.count(), []
            for layer in sorted(version.folders, key=int, reverse=True):
                layer_row_count = self.layers.read([layer]).count()
                if layer_row_count > 2 * row_count:
                    break
                row_count, layers_to_compact = row_count + layer_row_count, [
                    *layers_to_compact,
                    layer,
                ]
            if layers_to_compact:
                changes_df = self._combine(
                    self.layers.read(layers_to_compact)
                    .drop(_LAYER)
                    .unionByName(changes_df)
                )
            layer = changes_df.withColumn(_LAYER, lit(version.number))
            self.layers.overwrite(layer, layers_to_compact, progress)
