"""Approximate reports built from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_millis,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tonearm.functions.clock import (
    DAY_MS,
    epoch_second_to_date,
    month_start,
    is_valid_timestamp,
    week_start,
)
from tonearm.plans.events import get_dated_user_events, filter_not_null
from tonearm.sources.topics import decode_fields

# 2^14 registers give a standard error below 1% and use at most 16 KB.
_LISTENER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# A frequent-items sketch of this size has a count error below 0.03% of all plays.
_TRACKED_TITLES = 10_000
# Per-task title sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def daily_listener_sketches(listens: DataFrame) -> DataFrame:
    """Compute the exact listen count and a HyperLogLog sketch of listeners per day and plan."""
    return (
        get_dated_user_events(listens)
        .groupBy("event_date", "level")
        .agg(
            count("*").alias("listens"),
            hll_sketch_agg("userId", _LISTENER_SKETCH_BITS).alias("listeners"),
        )
    )


def listeners_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to listens and estimated listeners by plan and day, month or all time."""
    period_starts = {
        "day": col("event_date"),
        "month": month_start("event_date"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "level")
        .agg(
            F.sum("listens").alias("listens"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("approx_listeners"),
        )
    )


def _quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return one named approximate quantile per probability, all computed from a single sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def duration_quantiles(listens: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 song duration per week and plan."""
    return (
        filter_not_null(get_dated_user_events(listens), "duration")
        .groupBy(week_start("event_date").alias("week_start"), "level")
        .agg(
            count("*").alias("listens"),
            *_quantiles("duration", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def arrival_lag(messages: DataFrame, late_after_ms: int = DAY_MS) -> DataFrame:
    """Summarize the lag between event time and arrival time per topic and arrival date."""
    lags = (
        decode_fields(
            messages, StructType().add("ts", "long"), keep=["topic", "arrived_at"]
        )
        .filter(is_valid_timestamp())
        .withColumn("lag_ms", unix_millis("arrived_at") - col("ts"))
    )
    arrival_date = epoch_second_to_date(unix_seconds("arrived_at")).alias(
        "arrival_date"
    )
    return lags.groupBy("topic", arrival_date).agg(
        count("*").alias("messages"),
        count_if(col("lag_ms") > late_after_ms).alias("late_messages"),
        F.max("lag_ms").alias("max_lag_ms"),
        *_quantiles("lag_ms", p50_lag_ms=0.5, p99_lag_ms=0.99),
    )


def heavy_hitter_titles(listens: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the titles whose estimated play count is at least `min_share` of all plays.

    Given the sketch's error bound, the default includes every title with a true share of at least
    0.5% and none below 0.4%.
    """
    sketch_size = lit(_TRACKED_TITLES)
    sketches = (
        filter_not_null(listens, "userId", "sessionId", "song")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("song"), sketch_size).alias(
                "titles"
            ),
            count("*").alias("plays"),
        )
    )
    # Combining fails on empty input. Group by a constant, since a global aggregate would still run.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("titles"), sketch_size).alias(
            "titles"
        ),
        F.sum("plays").alias("total_plays"),
    )
    estimates = call_function("approx_top_k_estimate", col("titles"), sketch_size)
    return merged.select(
        inline(estimates).alias("song", "approx_plays"), "total_plays"
    ).filter(col("approx_plays") >= min_share * col("total_plays"))
