"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *extra_conditions: Column,
) -> DataFrame:
    """Join on null-safe `keys` and any `extra_conditions`, keeping only the left key columns.

    Use this when `df` may be skewed on the join key. Adaptive query execution (AQE) splits a hot
    key across tasks only if neither of the join's shuffles is shared. A plain equi-join shares
    them with an upstream or downstream aggregation on the same key, leaving the hot key in one
    task. A null-safe join partitions differently from any aggregation, so it can always be split.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), [*key_conditions, *extra_conditions], how
    )
    return joined_df.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
