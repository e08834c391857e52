"""Schema evolution for a live bronze table, with backfill of added fields.

Standard bronze tables drop undeclared fields and do not track each row's source message. Here each
row also stores its topic partition, its offset and the number of fields it was decoded with. Each
micro-batch is a partition of a versioned table, so replaying the topic rewrites only the batches
that are missing a field, and each backfill step is atomic.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when
from pyspark.sql.types import StructField, StructType

from tonearm.operators.pruning import build_range_filter
from tonearm.plans.events import is_from_source, union_by_source
from tonearm.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, EventKind
from tonearm.sources.topics import Topics, decode_fields
from tonearm.storage.files import join
from tonearm.storage.versions import Version, VersionedTable, partition_values
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.upserts import is_batch_applied, build_batch_progress

BATCHES_PER_STEP = 1000

_BATCH, _WIDTH = "batch_id", "decoded_fields"
_LINEAGE_SCHEMA = (
    StructType([MESSAGE_SCHEMA[k] for k in MESSAGE_KEY])
    .add(_BATCH, "long")
    .add(_WIDTH, "integer")
)


class EvolvingBronze:
    """The bronze table `<kind>_events_evolving`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, kind: EventKind):
        self.kind = kind
        self.name = f"{kind.table}_evolving"
        schema = StructType([*_LINEAGE_SCHEMA, *kind.schema])
        self.table = VersionedTable(spark, join(folder, self.name), schema, _BATCH)

    def fields(self) -> StructType:
        """Return the event kind's original fields, followed by any added fields."""
        return StructType.fromJson(self.table.current().schema)[len(_LINEAGE_SCHEMA) :]

    def read(self) -> DataFrame:
        """Read the current snapshot, one row per message. Fields missing at write time are null."""
        return self.table.read().drop(*_LINEAGE_SCHEMA.names)

    def add_fields(self, new_fields: StructType) -> None:
        """Add fields to the schema without rewriting data. Re-adding a field is a no-op."""
        next_version = self._draft()
        current_schema = StructType.fromJson(next_version.schema)
        columns = {field.name.lower(): field for field in current_schema}
        for field in new_fields.toNullable():
            if (
                not field.name.isidentifier()
                or field.name.lower() in _LINEAGE_SCHEMA.names
            ):
                raise ValueError(f"A field cannot be named {field.name}")
            requested = StructField(field.name, field.dataType)
            if (
                existing := columns.setdefault(field.name.lower(), requested)
            ) != requested:
                raise ValueError(
                    f"{requested.simpleString()} clashes with {existing.simpleString()}"
                )
        if len(columns) > len(current_schema):
            self.table.commit(
                replace(
                    next_version, schema=StructType([*columns.values()]).jsonValue()
                )
            )

    def ingest(self, streams: StreamGroup, topics: Topics) -> None:
        """Append each new message exactly once, using the schema as of stream startup."""
        schema = self.fields()
        events = decode_fields(topics.stream(self.kind), schema, MESSAGE_KEY)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not is_batch_applied(self.table, batch_id):
                df = batch_df.withColumns(
                    {_BATCH: lit(batch_id), _WIDTH: lit(len(schema))}
                )
                progress = build_batch_progress(self.table, batch_id)
                self.table.commit(replace(self.table.stage(df, []), progress=progress))

        streams.for_each_batch(f"bronze/{self.name}", events, append_batch)

    def replay(self, topics: Topics, batches_per_step: int = BATCHES_PER_STEP) -> None:
        """Backfill missing fields from the source messages, leaving other values unchanged.

        Each step is committed separately, so an interrupted replay resumes where it stopped. Rows
        whose messages have expired from the topic are kept, with nulls in the missing fields.
        """
        schema = self.fields()
        outdated = self.table.read().filter(col(_WIDTH) < len(schema))
        batch_ids = sorted(partition_values(outdated, _BATCH))
        for start in range(0, len(batch_ids), batches_per_step):
            partitions = batch_ids[start : start + batches_per_step]
            next_version = self._draft()
            backfilled = self._filled(
                self.table.read(partitions), topics.read(self.kind), schema
            )
            self.table.commit(
                self.table.stage(
                    backfilled.hint("rebalance", _BATCH), partitions, next_version
                )
            )

    def _filled(
        self, df: DataFrame, messages: DataFrame, schema: StructType
    ) -> DataFrame:
        # Compute one offset range per topic partition.
        offsets = df.groupBy("partition_id").agg(
            F.min("msg_offset"), F.max("msg_offset")
        )
        candidates = messages.filter(
            build_range_filter("msg_offset", [row[1:] for row in offsets.collect()])
        )
        new_fields = list(enumerate(schema.names))[len(self.kind.schema) :]
        # Decode the full schema so that invalid payloads are handled exactly as in the stream.
        recovered = decode_fields(candidates, schema, MESSAGE_KEY).select(
            *MESSAGE_KEY, struct(*[name for _, name in new_fields]).alias("_recovered")
        )
        backfill_cols = {
            name: when(col(_WIDTH) > index, col(name)).otherwise(
                col("_recovered")[name]
            )
            for index, name in new_fields
        }
        joined = df.join(
            recovered.dropDuplicates([*MESSAGE_KEY]), [*MESSAGE_KEY], "left"
        )
        return joined.withColumns(backfill_cols | {_WIDTH: lit(len(schema))}).drop(
            "_recovered"
        )

    def _draft(self) -> Version:
        """Return the next version, preserving progress so that the stream can resume."""
        current = self.table.current()
        return replace(current, number=current.number + 1)


def migrate(
    topics: Topics,
    kind: EventKind,
    new_fields: StructType,
    folder: str,
    checkpoint_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Add fields to the evolving table, ingest available messages and backfill older rows.

    Returns snapshots of the table before and after the backfill.
    """
    bronze = EvolvingBronze(topics.spark, folder, kind)
    bronze.add_fields(new_fields)
    with StreamGroup(checkpoint_dir) as streams:
        bronze.ingest(streams, topics)
    before = bronze.read()
    bronze.replay(topics)
    return before, bronze.read()


def recovery_report(before: DataFrame, after: DataFrame, field: str) -> DataFrame:
    """Count rows before and after, and distinct users after, per `field` value (including null)."""
    snapshots = union_by_source(
        before=before.select(field), after=after.select(field, "userId")
    )
    return snapshots.groupBy(field).agg(
        *[
            count_if(is_from_source(source)).alias(f"rows_{source}")
            for source in ("before", "after")
        ],
        count_distinct("userId").alias("users_after"),
    )
