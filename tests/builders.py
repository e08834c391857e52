"""Builders for test events and messages, as DataFrames or as files in a data directory."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tonearm.schemas import MESSAGE_SCHEMA, EventKind

_offsets = count()


def to_epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO date or datetime, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def events(
    spark: SparkSession, kind: EventKind, columns: str = "", *rows: tuple
) -> DataFrame:
    """Build a DataFrame of events of the given kind. Unspecified columns are null."""
    table = pa.Table.from_pylist(
        make_records(columns, *rows), to_arrow_schema(kind.schema)
    )
    return spark.createDataFrame(table)


def message(
    payload: Mapping | bytes | None, arrived_ms: int = to_epoch_ms("2026-03-01")
) -> dict:
    """Build a message with the next offset. Mapping payloads are serialized as JSON."""
    value = json.dumps(payload).encode() if isinstance(payload, Mapping) else payload
    return {
        "partition_id": 0,
        "msg_offset": next(_offsets),
        "arrived_at": arrived_ms * 1000,
        "value": value,
    }


def append_file(data_dir: str | Path, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a table, with a later mtime than the previous files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_incomplete"
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(table_dir / f"delivery-{file_index}.parquet")


def append_events(
    data_dir: str | Path, kind: EventKind, rows: Iterable[Mapping]
) -> None:
    append_file(
        data_dir,
        kind.table,
        pa.Table.from_pylist(list(rows), to_arrow_schema(kind.schema)),
    )


def append_messages(
    data_dir: str | Path, kind: EventKind, rows: Iterable[Mapping]
) -> None:
    append_file(
        data_dir,
        kind.topic,
        pa.Table.from_pylist(list(rows), to_arrow_schema(MESSAGE_SCHEMA)),
    )


def delete_last_commits(checkpoint_dir: str) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        if batch_ids := [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def get_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Map each Parquet part file under `root_dir` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("part-*.parquet")
    }
