"""Exact order statistics without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tonearm.functions.clock import floor_div
from tonearm.operators.joins import lookup_join


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Compute an integer column's median per group, averaging the middle two for even counts.

    A histogram locates the one or two buckets containing the median, and only those are sorted.
    Nulls are ignored, and groups with only null values are omitted.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_bucket", floor_div(value_col, bucket_width))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets_df = (
        value_counts_df.groupBy(*keys, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_total": F.sum("_rows").over(group_window),
                "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
                - col("_rows"),
            }
        )
        .filter(_contains_median())
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        lookup_join(value_counts_df, median_buckets_df, [*keys, "_bucket"])
        .withColumn(
            "_before",
            col("_before") + F.sum("_rows").over(bucket_window) - col("_rows"),
        )
        .filter(_contains_median())
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _contains_median() -> Column:
    """Check whether the `_rows` values at sorted offset `_before` include a median position."""
    return col("_total").between(
        2 * col("_before"), 2 * (col("_before") + col("_rows"))
    )
