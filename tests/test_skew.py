"""Tests for skew handling. Processing hot keys separately must not change the results."""

import pytest
from pyspark.sql.functions import expr

from tests.compare import get_final_plan, collect_sorted_rows
from tonearm.operators.ranking import range_partition_and_sort
from tonearm.operators.skew import HOT_KEY_SETTING, Keys


def test_hot_keys_are_isolated_without_a_shuffle(spark, settings):
    settings({HOT_KEY_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    keys = Keys.of(df, "key")
    assert collect_sorted_rows(keys.hot) == [(-1,)]
    assert (keys.hot_rows(df).count(), keys.ordinary_rows(df).count()) == (100, 200)
    assert "hashpartitioning" not in get_final_plan(keys.hot_rows(df))
    assert Keys.of(df, "id").hot is None


def test_range_partitions_stay_balanced_with_skewed_timestamps(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(24_000).withColumn("ts", expr("if(id % 3 = 0, 5000, id)"))
    partition_sizes = dict(
        collect_sorted_rows(
            range_partition_and_sort(df, ["ts", "id"]).groupBy("_range").count()
        )
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 1.5 * 24_000 / 8
