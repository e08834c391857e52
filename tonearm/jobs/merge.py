"""Idempotent, insert-only merge into a deduplicated listen fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from tonearm.operators.ranking import top_per_key
from tonearm.plans.events import filter_not_null
from tonearm.schemas import LISTEN_ATTRIBUTES, LISTEN_KEY
from tonearm.storage.appends import KeyedFolder


def merge_listens(listens: DataFrame, path: str, origin: str) -> KeyedFolder:
    """Insert new listens, tagged with `origin`, without updating existing rows.

    Duplicates are resolved by keeping the first row in ascending attribute order. Only the time
    ranges covered by the incoming listens are scanned in the target, however late they arrive.
    """
    # With `ts` first, the deduplication sort also gives the order required for the output files.
    merge_keys = list(dict.fromkeys(["ts", *LISTEN_KEY]))
    tiebreakers = [asc_nulls_last(name) for name in LISTEN_ATTRIBUTES]
    deduplicated_df = top_per_key(
        filter_not_null(listens, "userId"), merge_keys, tiebreakers, 1, "copy"
    ).select(*LISTEN_KEY, *LISTEN_ATTRIBUTES, lit(origin).alias("origin"))
    table = KeyedFolder(
        listens.sparkSession, path, deduplicated_df.schema, merge_keys, time="ts"
    )
    table.insert_unseen(deduplicated_df)
    return table
