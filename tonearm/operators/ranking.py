"""Top-k selection and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tonearm.storage.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a task sends at most `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null `value_col` with the highest `count_col` (smallest on ties)."""
    candidate = struct((-col(count_col)).alias("_rank"), value_col)
    return F.min(when(col(value_col).isNotNull(), candidate))[value_col]


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by `order` into range partitions of roughly equal size, identified by `_range`.

    `_id` increases monotonically in sort order. The result is materialized because recomputing
    the sort could produce different partition boundaries.
    """
    sorted_df = df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    return materialize(sorted_df, "sorted").withColumn(
        "_range", shiftright("_id", _ROW_BITS)
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows from 0 by `order`, using a parallel sort instead of a single-partition window."""
    sorted_df = range_partition_and_sort(df, order)
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = lit(np.fromiter(offsets, np.int64))[col("_range").cast("int")]
    return sorted_df.select(
        *df.columns, (offset + col("_id") % (1 << _ROW_BITS)).alias(output_col)
    )
