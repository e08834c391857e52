"""Deduplication by key. Partial aggregation before the shuffle keeps hot keys from causing skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order` ascending with nulls last.

    The result contains only the `keys` and `order` columns.
    """
    sort_fields = []
    for col_name in order:
        sort_fields += [col(col_name).isNull().alias(f"_no_{col_name}"), col(col_name)]
    min_df = rows.groupBy(*keys).agg(F.min(struct(*sort_fields)).alias("_least"))
    return min_df.select(*keys, *[f"_least.{col_name}" for col_name in order])
