"""Login and listen aggregates used by several marts.

A mart built on its own aggregates the fact table directly. Marts built together reuse
`Shared`, so the fact table is scanned only once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, grouping, weekofyear, when

from tonearm.functions.clock import event_date
from tonearm.schemas import FREE, PAID
from tonearm.storage.scratch import materialize

# Grouping key -> (output column, aggregate function, input column).
_LISTEN_TOTALS = {
    "weekday": ("mean_listening_time", avg, "duration"),
    "song": ("play_count", count, "sessionId"),
    "userId": ("listens", count, "userId"),
}


@dataclass(frozen=True)
class Shared:
    """Materialized aggregates of a fact table, accepted in its place by the functions below."""

    rows: DataFrame


def logins_per_user(logins: DataFrame | Shared) -> DataFrame:
    """Count each user's logins with a known outcome, successful logins and logins per plan."""
    if isinstance(logins, Shared):
        return logins.rows
    return logins.groupBy("userId").agg(
        count("success").alias("outcomes"),
        count_if("success").alias("successes"),
        count_if(col("level") == FREE).alias("free_count"),
        count_if(col("level") == PAID).alias("paid_count"),
    )


def listens_per(key: str, listens: DataFrame | Shared) -> DataFrame:
    """Return the mean duration per `weekday`, play count per `song` or listen count per `userId`."""
    output_col, agg_func, input_col = _LISTEN_TOTALS[key]
    if isinstance(listens, Shared):
        return listens.rows.filter(col(f"per_{key}")).select(key, output_col)
    keyed_listens = _with_week_number(listens) if key == "weekday" else listens
    return keyed_listens.groupBy(key).agg(agg_func(input_col).alias(output_col))


def share_logins(logins: DataFrame) -> Shared:
    """Materialize the `logins_per_user` aggregates for reuse."""
    return Shared(materialize(logins_per_user(logins), "login-totals"))


def share_listens(listens: DataFrame) -> Shared:
    """Materialize the `listens_per` aggregates for all three keys in a single pass."""
    columns = []
    for key, (output_col, agg_func, input_col) in _LISTEN_TOTALS.items():
        is_grouped_by_key = grouping(key) == 0
        # Null out the aggregate's input in the other grouping sets to keep the shuffle small.
        agg_expr = agg_func(when(is_grouped_by_key, col(input_col)))
        columns += [is_grouped_by_key.alias(f"per_{key}"), agg_expr.alias(output_col)]
    keys = list(_LISTEN_TOTALS)
    grouped = _with_week_number(listens).groupingSets([[key] for key in keys], *keys)
    return Shared(materialize(grouped.agg(*columns), "listen-totals"))


def _with_week_number(listens: DataFrame) -> DataFrame:
    return listens.withColumn("weekday", weekofyear(event_date()))
