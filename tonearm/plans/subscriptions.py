"""Subscription history and metrics, based on the plan reported in logins and plan changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    try_subtract,
    when,
)

from tonearm.functions.clock import DAY_MS, event_date, month_start, is_valid_timestamp
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.quantiles import exact_median
from tonearm.operators.skew import Keys
from tonearm.operators.timelines import Direction, as_of_join, with_neighbour
from tonearm.plans.events import get_dated_user_events, filter_not_null
from tonearm.schemas import FREE, PAID
from tonearm.storage.scratch import materialize

UNKNOWN_LEVEL = "unknown"
_MAX_WAIT_MS = 2**63 - 1


def get_plan_observations(logins: DataFrame, plan_changes: DataFrame) -> DataFrame:
    """Return `userId`, `ts` and `is_paid` for each event that reports a user's free or paid plan."""
    events = union_all(
        df.select("userId", "ts", "level") for df in (logins, plan_changes)
    )
    return (
        filter_not_null(events, "userId", "ts")
        .filter(col("level").isin(FREE, PAID))
        .select("userId", "ts", (col("level") == PAID).alias("is_paid"))
    )


def build_plan_history(observations: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 plan history, with contiguous, non-overlapping intervals.

    If a user has both plans at the same timestamp, the paid plan takes precedence.
    """
    user_keys = Keys.of(observations, "userId")
    level = when(bool_or("is_paid"), PAID).otherwise(FREE)
    levels = observations.groupBy("userId", "ts").agg(level.alias("level"))
    level_changes = (
        with_neighbour(levels, user_keys, ["ts"], Direction.BACKWARD)
        .filter(~col("level").eqNullSafe(col("neighbour.level")))
        .drop("neighbour")
    )
    return with_neighbour(level_changes, user_keys, ["ts"], Direction.FORWARD).select(
        "userId",
        "level",
        col("ts").alias("valid_from"),
        col("neighbour.ts").alias("valid_to"),
        col("neighbour").isNull().alias("is_current"),
    )


def listens_by_active_plan(listens: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate listens by user and plan as of the listen time, counting `level` mismatches."""
    listens = filter_not_null(listens, "userId").select(
        "userId", "ts", "level", "duration"
    )
    joined = as_of_join(
        listens,
        # Ties resolve to the minimum value, so using `is_free` gives the paid plan precedence.
        observations.withColumn("is_free", ~col("is_paid")),
        Keys.of(union_all([listens, observations]), "userId"),
        "is_free",
        {"was_free": Direction.BACKWARD},
    )
    was_free = col("was_free")
    active_level = when(was_free, FREE).when(~was_free, PAID).otherwise(UNKNOWN_LEVEL)
    return joined.groupBy("userId", active_level.alias("level_in_force")).agg(
        count("*").alias("listens"),
        count_if(~col("level").eqNullSafe(active_level)).alias("mismatches"),
        F.sum("duration").alias("listening_seconds"),
    )


def conversion_by_cohort(observations: DataFrame) -> DataFrame:
    """Compute paid conversion rate and median time to convert by first month on the free plan."""
    free_observations = observations.filter(~col("is_paid") & is_valid_timestamp())
    ms_to_convert = coalesce(
        try_subtract(F.min("ts"), col("start_ts")), lit(_MAX_WAIT_MS)
    )
    free_starts = free_observations.groupBy("userId").agg(F.min("ts").alias("start_ts"))
    cohort = month_start(event_date("start_ts")).alias("cohort_month")
    conversions = materialize(
        lookup_join(observations.filter("is_paid"), free_starts, ["userId"])
        .filter(col("ts") > col("start_ts"))
        .groupBy("userId", "start_ts")
        .agg(ms_to_convert.alias("wait_ms"))
        .select(cohort, "wait_ms"),
        "conversion-waits",
    )
    cohort_dfs = [
        free_starts.select(cohort, "start_ts"),
        conversions,
        exact_median(conversions, ["cohort_month"], "wait_ms", "median_ms"),
    ]
    free_users = count("start_ts")
    converted_users = count("wait_ms")
    return (
        union_all(cohort_dfs)
        .groupBy("cohort_month")
        .agg(
            free_users.alias("free_users"),
            converted_users.alias("converted_users"),
            (converted_users / free_users).alias("conversion_rate"),
            (F.max("median_ms") / DAY_MS).alias("median_days_to_convert"),
        )
    )


def paying_users_per_day(observations: DataFrame) -> DataFrame:
    """Count end-of-day paying users, and those gained and lost, for each day with an observation.

    Both windows have at most one row per day in each partition, so their size is bounded by the
    number of days rather than the number of events.
    """
    is_paid_at_day_end = F.max(when(col("is_paid"), col("ts"))).eqNullSafe(F.max("ts"))
    user_days = (
        get_dated_user_events(observations)
        .groupBy("userId", "event_date")
        .agg(is_paid_at_day_end.cast("int").alias("paying"))
    )
    previous_paying = lag("paying", 1, 0).over(
        Window.partitionBy("userId").orderBy("event_date")
    )
    daily_changes = (
        user_days.withColumn("change", col("paying") - previous_paying)
        .groupBy("event_date")
        .agg(
            count_if(col("change") > 0).alias("gained"),
            count_if(col("change") < 0).alias("lost"),
        )
    )
    running_total = F.sum(col("gained") - col("lost")).over(
        Window.orderBy("event_date")
    )
    return daily_changes.withColumn("paid_users", running_total)
