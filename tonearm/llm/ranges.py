"""Histogram sort: weight-balanced range partitioning using exact counts instead of sampling.

Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass sums
the weight between candidate keys across all partitions. If no candidate is close enough to a target
split point, the next pass subdivides the interval containing it. These passes read only keys and
weights; the full rows are shuffled once, at the end.

Because the counts are exact, the ranges are deterministic across retries, and each range's row
offset is known without an extra pass.
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, lpad, row_number

from tonearm.llm.documents import document_id, text_hash
from tonearm.llm.expressions import literal_array, array_bisect_right
from tonearm.storage.scratch import materialize

_MIN_LONG = -(1 << 63)
_MAX_KEY_SENTINEL = "G"
_PROBES_PER_PASS = 4096
_INNER_TOLERANCE = 0.5


def sort_key(primary: Column, secondary: Column) -> Column:
    """Encode two integers as an order-preserving string of 32 hex digits, with nulls first."""

    def to_sortable_hex(value: Column) -> Column:
        min_long = lit(_MIN_LONG)
        return lpad(
            F.hex(coalesce(value.cast("long"), min_long).bitwiseXOR(min_long)), 16, "0"
        )

    return concat(to_sortable_hex(primary), to_sortable_hex(secondary))


def doc_id_sort_key() -> Column:
    """Return a sort key for ascending `doc_id`, with nulls first and ties broken by text hash."""
    return sort_key(document_id(), text_hash())


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of `key`. An empty range shares its first key with the next range."""

    key: Column
    first_keys: list[str]
    rows_before: list[int]

    def __len__(self) -> int:
        return len(self.first_keys)

    def without_empty(self) -> "Ranges":
        """Return the non-empty ranges, or a single range if there are no rows."""
        offsets_by_key = dict(zip(self.first_keys, self.rows_before))
        if len(offsets_by_key) > 1:
            offsets_by_key.pop(_MAX_KEY_SENTINEL, None)
        return Ranges(self.key, list(offsets_by_key), list(offsets_by_key.values()))

    def number(self) -> Column:
        """Return each row's zero-based range index."""
        return _bucket_index(self.key, self.first_keys[1:])

    def exchange(self, df: DataFrame, range_col: str) -> DataFrame:
        """Shuffle each range into its own partition and add the range index as `range_col`."""
        return df.withColumn(range_col, self.number()).repartitionById(
            len(self), col(range_col)
        )

    def rank(self, range_col: str, *tiebreakers: str) -> Column:
        """Return the zero-based global rank by key and `tiebreakers`. Use after `exchange`."""
        local_rank = row_number().over(
            Window.partitionBy(range_col).orderBy(self.key, *tiebreakers)
        )
        return literal_array(self.rows_before, "long")[col(range_col)] + local_rank - 1


class _HistogramBin(NamedTuple):
    first: int
    last: int
    rows: int
    weight: int


def compute_balanced_ranges(
    df: DataFrame,
    key: Column,
    weight: Column,
    max_weight: int,
    n_shards: int = 1,
    tolerance: float = 0.01,
) -> Ranges:
    """Split `df` on its `sort_key` into `n_shards` shards with equal `weight` and range count.

    There are enough ranges to fill the shuffle partitions and keep each near or below `max_weight`.
    A shard's weight is within `tolerance` of the mean unless a hot key weighing more than that
    margin falls on its boundary: rows with the same key are never split.
    """
    keys_df = materialize(df.select(key.alias("key"), weight.alias("weight")), "keys")
    bins = _compute_histogram(keys_df, set())
    total = sum(b.weight for b in bins)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = ceil(max(shuffle_partitions, total / max_weight) / n_shards)
    n_ranges = n_shards * ranges_per_shard
    if not total:
        return Ranges(key, [_MAX_KEY_SENTINEL] * n_ranges, [0] * n_ranges)

    shard_tol = tolerance * total / n_shards / 2
    range_tol = _INNER_TOLERANCE * total / n_ranges / 2
    targets = [
        (total * i / n_ranges, range_tol if i % ranges_per_shard else shard_tol)
        for i in range(1, n_ranges)
    ]
    while probes := _refine_probes(bins, targets):
        bins = _compute_histogram(keys_df, probes)

    cumulative_weights = [0, *accumulate(b.weight for b in bins)]
    row_offsets = [0, *accumulate(b.rows for b in bins)]
    first_keys = [*(_to_hex_key(b.first) for b in bins), _MAX_KEY_SENTINEL]
    edges = [0, *(_nearest_edge(cumulative_weights, target) for target, _ in targets)]
    return Ranges(key, [first_keys[i] for i in edges], [row_offsets[i] for i in edges])


def _to_hex_key(value: int) -> str:
    return f"{value:032X}"


def _bucket_index(key: Column, boundaries: list[str]) -> Column:
    padded = [*boundaries, _MAX_KEY_SENTINEL]
    return array_bisect_right(literal_array(padded, "string"), len(padded), key)


def _compute_histogram(keys_df: DataFrame, probes: set[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins delimited by `probes`, sorted by key."""
    bin_index = _bucket_index(
        col("key"), [_to_hex_key(probe) for probe in sorted(probes)]
    )
    by_bin = keys_df.withColumn("interval", bin_index).groupBy("interval")
    stats = by_bin.agg(
        F.min("key"), F.max("key"), count("*"), F.sum("weight")
    ).collect()
    return sorted(
        _HistogramBin(int(low, 16), int(high, 16), n, weight)
        for _, low, high, n, weight in stats
    )


def _nearest_edge(cumulative_weights: list[int], target: float) -> int:
    upper = bisect_right(cumulative_weights, target)
    return min(
        upper - 1, upper, key=lambda edge: abs(cumulative_weights[edge] - target)
    )


def _refine_probes(
    bins: list[_HistogramBin], targets: list[tuple[float, float]]
) -> set[int]:
    """Return the next pass's probes; empty once every target is met or cannot be improved."""
    cumulative_weights = [0, *accumulate(b.weight for b in bins)]
    probes, unresolved_by_bin = set(), Counter()
    for target, tolerance in targets:
        index = bisect_right(cumulative_weights, target) - 1
        probes.update(b.first for b in bins[index : index + 2])
        error = abs(
            cumulative_weights[_nearest_edge(cumulative_weights, target)] - target
        )
        if error > tolerance and bins[index].first < bins[index].last:
            unresolved_by_bin[bins[index]] += 1
    if not unresolved_by_bin:
        return set()
    probes_per_target = max(4, _PROBES_PER_PASS // unresolved_by_bin.total())
    for (first, last, _, _), n_targets in unresolved_by_bin.items():
        n_probes = n_targets * probes_per_target
        probes.update(
            last - (last - first) * step // n_probes for step in range(n_probes)
        )
    return probes
