"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from tests.compare import get_final_plan
from tonearm.plans.events import filter_not_null
from tonearm.plans.gold import MARTS
from tonearm.queries.index import QUERIES
from tonearm.schemas import LISTEN
from tonearm.sources.topics import ArchivedTopics, decode


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins to mimic large inputs, and avoid truncating plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    "mart", [name for name in MARTS if name != "daily_user_listen_counts"]
)
def test_mart_pushes_down_filters_prunes_columns_and_stays_distributed(
    spark, folders, mart
):
    plan = get_final_plan(QUERIES[f"gold_{mart}"](spark, folders["small"]))
    scans = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*?)>", plan)
    assert scans
    assert all("IsNotNull(userId)" in filters for filters, _ in scans)
    assert not any(re.search("userAgent|city|artist", columns) for _, columns in scans)
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(spark, folders):
    listens = decode(ArchivedTopics(spark, folders["small"]).read(LISTEN), LISTEN)
    assert (
        get_final_plan(filter_not_null(listens, "userId", "ts", "song")).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["listen_playbacks"])
def test_timeline_without_hot_keys_is_shuffled_once(spark, folders, name):
    assert get_final_plan(QUERIES[name](spark, folders["small"])).count("Exchange") == 1
