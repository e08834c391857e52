import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tests.compare import get_final_plan, collect_sorted_rows
from tonearm.operators.dedupe import least_per_key
from tonearm.operators.joins import lookup_join
from tonearm.operators.quantiles import exact_median
from tonearm.operators.ranking import most_frequent, with_global_row_number, top_per_key
from tonearm.operators.seconds import with_per_second_counts


def test_lookup_join_is_null_safe_and_does_not_duplicate_key_columns(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "key string, x long")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "key string, y long")
    joined = lookup_join(left, right, ["key"], "left")
    assert collect_sorted_rows(joined) == [(None, 1, 10), ("a", 2, 20), ("b", 3, None)]


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, 0, id % 5000)"))
    starts = facts.groupBy("key").agg(F.min("id").alias("start"))

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(F.sum(col("id") - col("start")))

    assert "skew=true" in get_final_plan(
        aggregate_by_key(lookup_join(facts, starts, ["key"]))
    )
    assert "skew=true" not in get_final_plan(
        aggregate_by_key(facts.join(starts, "key"))
    )


def test_per_second_counts_are_exact_with_an_event_every_millisecond(spark):
    events_df = spark.range(-19_999, 20_000).withColumn("second", expr("id DIV 1000"))
    seconds_df = spark.range(-25, 25).toDF("second")
    actual = with_per_second_counts(
        seconds_df, events_df, all=lit(True), late=col("id") >= 17_500
    )
    late_counts = {17: 500, 18: 1_000, 19: 1_000}
    assert collect_sorted_rows(actual) == [
        (n, 1_000 if n else 1_999, late_counts.get(n, 0)) for n in range(-19, 20)
    ]


def test_least_per_key_selects_whole_row_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 7, None), (1, 7, "z"), (1, 8, "a"), (None, None, None)]
    df = spark.createDataFrame(rows, "key long, ts long, name string")
    actual = least_per_key(df, ["key"], ["ts", "name"])
    assert collect_sorted_rows(actual) == [(None, None, None), (1, 7, "z")]


@pytest.mark.parametrize("bucket_width", [1, 7, 1 << 20])
def test_median_is_exact(spark, bucket_width):
    rng = random.Random(bucket_width)
    groups = {
        size: [rng.randint(-30, 30) for _ in range(size)]
        for size in [*range(1, 12), 500]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (0, None)], "key long, value long")
    actual = exact_median(df, ["key"], "value", "median", bucket_width)
    assert collect_sorted_rows(actual) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = with_global_row_number(spark.range(1_000), [desc("id")], "number")
    assert collect_sorted_rows(actual) == [
        (value, 999 - value) for value in range(1_000)
    ]


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    actual = top_per_key(df, ["key"], [desc("id")], 2, "place")
    assert collect_sorted_rows(actual) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(actual)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame(
        [(None, 9), ("b", 3), ("a", 3), ("", 1)], "value string, n long"
    )
    assert collect_sorted_rows(df.agg(most_frequent("value", "n"))) == [("a",)]
