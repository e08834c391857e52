"""Listener segmentation by time of day."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor, least, lit, struct

from tonearm.functions.clock import event_hour
from tonearm.plans.events import get_dated_user_events
from tonearm.storage.scratch import materialize

# Six-hour dayparts, starting at midnight UTC.
DAYPART_SHARE_COLUMNS = (
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
)


def segment_listeners(listens: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Compute each user's share of listens per daypart and assign a k-means segment from 0 to 3.

    Clusters are initialized from each user's busiest daypart instead of random centroids. This
    makes the result reproducible and the labels interpretable, and since no iteration increases the
    cost, it is never worse than that baseline. Iteration stops when the relative improvement in cost
    is at most `tolerance`. Only the four centroids and their costs are collected to the driver.
    """
    daypart = floor(event_hour() / 6)
    shares = [
        avg((daypart == i).cast("int")).alias(name)
        for i, name in enumerate(DAYPART_SHARE_COLUMNS)
    ]
    users = materialize(
        get_dated_user_events(listens).groupBy("userId").agg(*shares), "listener-shares"
    )

    segments = range(len(DAYPART_SHARE_COLUMNS))
    centroids = {
        segment: [float(axis == segment) for axis in segments] for segment in segments
    }
    previous_cost = math.inf
    while True:
        clusters = (
            users.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                array(*map(avg, DAYPART_SHARE_COLUMNS)).alias("mean"),
                F.sum("nearest.cost").alias("cost"),
            )
            .collect()
        )
        centroids |= {cluster.segment: cluster.mean for cluster in clusters}
        cost = sum(cluster.cost for cluster in clusters)
        if cost >= previous_cost * (1 - tolerance):
            break
        previous_cost = cost
    return users.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct of the nearest centroid's squared distance (`cost`) and id (`segment`)."""
    candidates = []
    for segment, centroid in centroids.items():
        cost = sum(
            (col(name) - value) ** 2
            for name, value in zip(DAYPART_SHARE_COLUMNS, centroid)
        )
        candidates.append(struct(cost.alias("cost"), lit(segment).alias("segment")))
    return least(*candidates)
