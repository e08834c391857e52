"""Split documents into shards of roughly equal byte size using histogram sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, octet_length, xxhash64

from tonearm.llm.documents import (
    document_id,
    unique_column_name,
    text_hash,
    text_or_empty,
)
from tonearm.llm.expressions import literal_array
from tonearm.llm.ranges import compute_balanced_ranges, sort_key

RECORD_OVERHEAD_BYTES = 16
TASK_BYTES = 256 << 20


def record_size_bytes() -> Column:
    """Return the UTF-8 byte length of the text plus a fixed per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.01,
    order_by: Column | None = None,
) -> DataFrame:
    """Add `size` in bytes, a zero-based `shard`, and `slot`, a zero-based row number per shard.

    Shards are contiguous ranges of the integer `order_by`. It defaults to a hash of the text,
    which randomizes the corpus order and keeps identical texts adjacent. Ties are broken by a hash
    of id and text, so a group is split only when needed for balance. Each shard's byte size is
    within `tolerance` of the mean, plus at most half of the document at each of its two boundaries.

    Rows are shuffled once and returned sorted by shard and slot. Each shard spans as many
    partitions as its size requires, so `write.partitionBy("shard")` needs no further shuffle.

    Null text counts as zero bytes, and a null `order_by` sorts first. Rows with the same id and
    text get adjacent slots in one shard. Some shards are empty if there are too few documents or
    one is larger than a shard. Other columns are preserved, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    primary_sort_key = text_hash() if order_by is None else order_by
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_df = docs.withColumn(
        key_col, sort_key(primary_sort_key, xxhash64(document_id(), text_hash()))
    )
    ranges = compute_balanced_ranges(
        keyed_df, col(key_col), record_size_bytes(), TASK_BYTES, n_shards, tolerance
    )
    ranges_per_shard = len(ranges) // n_shards
    shard = floor(col(range_col) / ranges_per_shard).cast("int")
    slot = (
        ranges.rank(range_col)
        - literal_array(ranges.rows_before[::ranges_per_shard], "long")[shard]
    )
    new_columns = {"size": record_size_bytes(), "shard": shard, "slot": slot}
    return (
        ranges.exchange(keyed_df, range_col)
        .withColumns(new_columns)
        .drop(key_col, range_col)
    )
