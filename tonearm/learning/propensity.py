"""Churn and upgrade propensity models.

To prevent leakage, features use only events before the cutoff and labels only the weeks after it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    when,
)

from tonearm.functions.clock import DAY_MS, floor_div, midnight_ms
from tonearm.learning.classifier import score_users
from tonearm.plans.events import is_from_source, filter_not_null, union_by_source
from tonearm.schemas import FREE, PAID

# Must not exceed 63, since each user's active days are tracked in a 64-bit bitmask.
LOOKBACK_DAYS = 56
OUTCOME_DAYS = 28


def _filter_relative_to_cutoff(
    events: DataFrame, cutoff: date, start_day: int, end_day: int
) -> DataFrame:
    """Keep events with a user ID in days [`start_day`, `end_day`) relative to the cutoff.

    Adds `offset_ms`, the event time relative to the cutoff.
    """
    cutoff_ms = midnight_ms(cutoff)
    in_range = col("ts").between(
        cutoff_ms + start_day * DAY_MS, cutoff_ms + end_day * DAY_MS - 1
    )
    return (
        filter_not_null(events, "userId")
        .filter(in_range)
        .withColumn("offset_ms", col("ts") - cutoff_ms)
    )


def _count_active_days(condition: Column) -> Column:
    days_before_cutoff = (-floor_div("offset_ms", DAY_MS)).cast("int")
    day_bit = call_function("shiftleft", lit(1).cast("long"), days_before_cutoff)
    return bit_count(bit_or(when(condition, day_bit).otherwise(0)))


def _days_since_last_event(condition: Column) -> Column:
    return -F.max(when(condition, col("offset_ms"))) / DAY_MS


def predict_churn(listens: DataFrame, page_views: DataFrame, cutoff: date) -> DataFrame:
    """Predict each recent listener's probability of no listens in the four weeks from the cutoff."""
    events = union_by_source(
        listens=_filter_relative_to_cutoff(
            listens, cutoff, -LOOKBACK_DAYS, OUTCOME_DAYS
        ),
        page_views=_filter_relative_to_cutoff(page_views, cutoff, -LOOKBACK_DAYS, 0),
    )
    is_before_cutoff = col("offset_ms") < 0
    is_prior_listen = is_before_cutoff & is_from_source("listens")
    users = events.groupBy("userId").agg(
        bool_and(is_before_cutoff).alias("churned"),
        count_if(is_prior_listen).alias("listens"),
        _days_since_last_event(is_prior_listen).alias("days_since_listen"),
        _days_since_last_event(is_before_cutoff).alias("days_since_event"),
        _count_active_days(is_before_cutoff).alias("active_days"),
    )
    features = [
        log1p("days_since_listen"),
        col("days_since_event") / OUTCOME_DAYS,
        log("active_days"),
        # Expected active days missed since the last event, given the user's activity rate.
        log1p(col("days_since_event") * col("active_days") / LOOKBACK_DAYS),
    ]
    return score_users(
        users.filter(col("listens") > 0), features, "churned", "churn_score"
    )


def predict_upgrades(
    page_views: DataFrame, plan_changes: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability of upgrading within four weeks for users last seen on the free plan."""
    level = col("level")
    events = union_by_source(
        page_views=_filter_relative_to_cutoff(
            page_views, cutoff, -LOOKBACK_DAYS, 0
        ).filter(level.isin(FREE, PAID)),
        upgrades=_filter_relative_to_cutoff(
            plan_changes, cutoff, 0, OUTCOME_DAYS
        ).filter(level == PAID),
    )
    is_page_view = is_from_source("page_views")
    users = events.groupBy("userId").agg(
        bool_or(is_from_source("upgrades")).alias("upgraded"),
        _days_since_last_event(is_page_view & (level == FREE)).alias("days_since_free"),
        _days_since_last_event(is_page_view & (level == PAID)).alias("days_since_paid"),
        _count_active_days(is_page_view).alias("active_days"),
        count_if(is_page_view).alias("views"),
        count_if(col("page") == "Upgrade").alias("upgrade_views"),
    )
    is_on_free_plan = col("days_since_free") < coalesce(
        "days_since_paid", lit(float("inf"))
    )
    features = [
        log("views"),
        log("active_days"),
        col("days_since_free") / OUTCOME_DAYS,
        log1p("upgrade_views"),
    ]
    return score_users(
        users.filter(is_on_free_plan), features, "upgraded", "upgrade_score"
    )
