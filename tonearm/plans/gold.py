"""The eight published gold marts.

Dashboards depend on their names and values, so the marts keep their established definitions even
where the name is misleading. In those cases, the docstring notes the difference and refers to the
report with the expected semantics.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from tonearm.functions.clock import DAY_SECONDS, epoch_second_to_date, date_parts
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.seconds import with_per_second_counts
from tonearm.plans.totals import (
    Shared,
    listens_per,
    logins_per_user,
    share_listens,
    share_logins,
)

_DAY_COLUMNS = ("year", "month", "day")


def daily_user_listen_counts(listens: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count listens per user and day, once for each `dim_time` row in the same second.

    The dimension has millisecond grain but is matched by second, so busy seconds are overcounted;
    `listening.daily_listens` counts each listen once. A direct join would fan out to as many as
    1,000 rows per listen, so the dimension is pre-aggregated to per-second weights that are summed.
    """
    second = unix_seconds("ts_ts").alias("second")
    weighted_listens = with_per_second_counts(
        listens.select("userId", "sessionId", second),
        dim_time.select(second),
        weight=lit(True),
    )
    listen_weight = when(col("sessionId").isNotNull(), col("weight")).otherwise(0)
    return (
        weighted_listens.groupBy(
            "userId", epoch_second_to_date("second").alias("event_date")
        )
        .agg(F.sum(listen_weight).alias("listen_count"))
        .select("userId", *date_parts("event_date"), "listen_count")
    )


def weekday_mean_listening_time(listens: DataFrame | Shared) -> DataFrame:
    """Average song duration per ISO week number. See `listening.listens_by_weekday` for weekdays."""
    return listens_per("weekday", listens)


def top_songs_by_play_count(listens: DataFrame | Shared) -> DataFrame:
    """Count plays with a session ID for every title, unranked. See `charts.top_titles` for ranks."""
    return listens_per("song", listens)


def free_vs_paid_users_comparison(
    listens: DataFrame | Shared, dim_user: DataFrame
) -> DataFrame:
    """Count listens per `dim_user` level. See `listening.listens_by_level` for user counts."""
    listens_per_user = listens_per("userId", listens)
    return (
        listens_per_user.join(dim_user, "userId")
        .groupBy("level")
        .agg(F.sum("listens").alias("user_count"))
    )


def mean_session_time(logins: DataFrame | Shared) -> DataFrame:
    """Compute login success rate per user. See `sessions.durations_per_user` for session time."""
    success_rate = try_divide("successes", "outcomes")
    return logins_per_user(logins).select(
        "userId", success_rate.alias("avg_session_time")
    )


def conversion_rates(logins: DataFrame | Shared) -> DataFrame:
    """Compute each user's free and paid login counts and the paid share.

    See `subscriptions.conversion_by_cohort` for user conversion.
    """
    free_count = col("free_count")
    paid_count = col("paid_count")
    paid_share = try_divide(paid_count, free_count + paid_count)
    return logins_per_user(logins).select(
        "userId", free_count, paid_count, paid_share.alias("conversion_rate")
    )


def event_status_grouping(page_views: DataFrame) -> DataFrame:
    """Count page views with a session ID per HTTP status."""
    return page_views.groupBy("status").agg(count("sessionId").alias("event_count"))


def new_user_week1_behavior(logins: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Count each user's logins up to seven days after registration.

    The login time in epoch seconds is compared with the raw registration value, which is normally
    in milliseconds, so nearly every login counts. `users.first_week_activity` uses consistent units.
    """
    week_before_login = unix_seconds("ts_ts") - 7 * DAY_SECONDS
    return (
        lookup_join(logins, dim_user.select("userId", "registration"), ["userId"])
        .filter(week_before_login <= col("registration"))
        .groupBy("userId")
        .agg(count("sessionId").alias("new_user_behavior"))
    )


@dataclass(frozen=True)
class Mart:
    """A mart's build function, silver input tables and key columns.

    `share` computes aggregates shared with other marts, which `build` accepts as its first input.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    keys: Sequence[str]
    share: Callable[[DataFrame], Shared] | None = None


MARTS = {
    definition.build.__name__: definition
    for definition in (
        Mart(conversion_rates, ["fact_auth_events"], ["userId"], share_logins),
        Mart(
            daily_user_listen_counts,
            ["fact_listen_events", "dim_time"],
            ["userId", *_DAY_COLUMNS],
        ),
        Mart(event_status_grouping, ["fact_page_view_events"], ["status"]),
        Mart(
            free_vs_paid_users_comparison,
            ["fact_listen_events", "dim_user"],
            ["level"],
            share_listens,
        ),
        Mart(mean_session_time, ["fact_auth_events"], ["userId"], share_logins),
        Mart(new_user_week1_behavior, ["fact_auth_events", "dim_user"], ["userId"]),
        Mart(top_songs_by_play_count, ["fact_listen_events"], ["song"], share_listens),
        Mart(
            weekday_mean_listening_time,
            ["fact_listen_events"],
            ["weekday"],
            share_listens,
        ),
    )
}


def mart(name: str, silver: Callable[[str], DataFrame | Shared]) -> DataFrame:
    """Build the named mart, using `silver` to load its input tables by name."""
    definition = MARTS[name]
    return definition.build(*map(silver, definition.inputs))


def group_marts_by_shared_scan(mart_names: Sequence[str]) -> list[list[str]]:
    """Group marts that can share a single scan of their fact table."""
    groups = defaultdict(list)
    for name in mart_names:
        groups[MARTS[name].share or name].append(name)
    return list(groups.values())


def build_shared_loader(
    mart_names: Sequence[str], silver: Callable[[str], DataFrame]
) -> Callable[[str], DataFrame | Shared]:
    """Return a silver table loader for one group from `group_marts_by_shared_scan`.

    For groups with multiple marts, the loader returns shared aggregates instead of the fact table.
    """
    if len(mart_names) == 1:
        return silver
    definition = MARTS[mart_names[0]]
    fact_table = definition.inputs[0]
    totals = definition.share(silver(fact_table))
    return lambda name: totals if name == fact_table else silver(name)


def unpivot_marts(load: Callable[[str], DataFrame]) -> DataFrame:
    """Unpivot all mart measures into one long-format table, using `load` to read marts by name."""

    def unpivot_mart(name: str) -> DataFrame:
        df, keys = load(name), MARTS[name].keys
        group_key = when(col(keys[0]).isNotNull(), concat_ws("|", *keys))
        measures = [
            col(column).cast("double") for column in df.columns if column not in keys
        ]
        labelled = df.select(
            lit(name).alias("mart"), group_key.alias("group_key"), *measures
        )
        return labelled.unpivot(["mart", "group_key"], None, "measure", "measure_value")

    return union_all(map(unpivot_mart, MARTS))
