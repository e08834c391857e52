"""Prune a large stored table to the rows an incoming batch may affect, without shuffling it.

Pruning can produce false positives but never false negatives, so follow it with an exact join.
"""

import operator
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    sequence,
    unix_date,
    xxhash64,
)

from tonearm.functions.clock import saturating_add, storage_date

_MAX_RANGES = 16
# Keys are broadcast as 8-byte hashes, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


class PruningSplit(NamedTuple):
    """Stored rows that a batch may affect (`near`) and those it cannot (`far`)."""

    near: DataFrame
    far: DataFrame


def build_range_filter(
    col_name: str, ranges: Iterable[tuple[int, int]], or_null: bool = False
) -> Column:
    """Build a pushdown predicate that matches every value in the inclusive `ranges`.

    To keep the predicate small, ranges are merged across all but the widest gaps.
    """
    ranges = sorted(ranges)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(ranges)})
    predicates = [
        col(col_name).between(
            ranges[start][0], max(upper for _, upper in ranges[start:end])
        )
        for start, end in pairwise(split_points)
    ]
    return reduce(
        operator.or_, predicates, col(col_name).isNull() if or_null else lit(False)
    )


class PruningBounds(NamedTuple):
    """The partition `dates` a batch may affect, and a timestamp predicate (`times`) within them."""

    dates: list[date]
    times: Column


def compute_pruning_bounds(
    batch_df: DataFrame, time_col: str, margin_ms: int = 0
) -> PruningBounds:
    """Compute bounds covering `margin_ms` around each `time_col` value (epoch ms) in `batch_df`.

    Uses one range per day, so a few outlier timestamps don't widen the bounds to the full history.
    """
    daily_bounds = (
        batch_df.groupBy(unix_date(storage_date(time_col)))
        .agg(
            F.min(saturating_add(time_col, -margin_ms)).alias("first"),
            F.max(saturating_add(time_col, margin_ms)).alias("last"),
            bool_or(col(time_col).isNull()).alias("has_null"),
        )
        .withColumn(
            "dates", sequence(*map(unix_date, map(storage_date, ["first", "last"])))
        )
        .collect()
    )
    dates = {
        date(1970, 1, 1) + timedelta(epoch_day)
        for day in daily_bounds
        for epoch_day in day.dates
    }
    ranges = [(day.first, day.last) for day in daily_bounds if day.first is not None]
    return PruningBounds(
        sorted(dates),
        build_range_filter(time_col, ranges, any(day.has_null for day in daily_bounds)),
    )


def split_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_row_count: int
) -> PruningSplit:
    """Split `stored_df` by whether each row's `keys` may occur in `batch_df`.

    If `batch_row_count` exceeds the broadcast limit, all rows are returned as `near` and the
    downstream join shuffles them.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return PruningSplit(near=stored_df, far=stored_df.limit(0))
    hashes_df = broadcast(batch_df.select(xxhash64(*keys).alias("_hash")))
    hash_matches = xxhash64(*keys) == col("_hash")
    return PruningSplit(
        *[
            stored_df.join(hashes_df, hash_matches, how)
            for how in ("left_semi", "left_anti")
        ]
    )
