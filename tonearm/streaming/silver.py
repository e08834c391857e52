"""Silver layer: build three fact tables and four dimension tables from the bronze streams."""

from collections.abc import Sequence

from tonearm.plans.silver import DIMENSIONS, FACTS, build_fact
from tonearm.schemas import SILVER_SCHEMAS
from tonearm.sources.tables import Bronze
from tonearm.storage.appends import KeyedFolder
from tonearm.storage.files import join
from tonearm.streaming.group import StreamGroup


def conform(
    streams: StreamGroup,
    bronze: Bronze,
    folder: str,
    tables: Sequence[str] = tuple(SILVER_SCHEMAS),
) -> None:
    """Maintain the silver tables in `folder`. Each stream reads only the columns it needs."""
    for name in tables:
        if name in FACTS:
            fact_df = build_fact(bronze.stream(FACTS[name]), FACTS[name])
            streams.append(f"silver/{name}", fact_df, join(folder, name))
        else:
            _extend_dimension(streams, bronze, name, join(folder, name))


def _extend_dimension(
    streams: StreamGroup, bronze: Bronze, name: str, path: str
) -> None:
    """Append one row per key, using the earliest event in the first batch that contains the key.

    Each batch is pre-aggregated by key before the shuffle, then deduplicated against the table.
    `dropDuplicates` would shuffle every event, send all events for a hot key to one task, and keep
    a second copy of the dimension in the state store indefinitely.
    """
    dimension = DIMENSIONS[name]
    table = KeyedFolder(
        bronze.spark, path, SILVER_SCHEMAS[name], dimension.keys, dimension.time
    )
    streams.for_each_batch(
        f"silver/{name}",
        dimension.events(bronze.stream),
        lambda batch_df, _: table.insert_unseen(dimension.build(batch_df)),
    )
