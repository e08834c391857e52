"""Anomaly detection for accounts that are shared, automated or under attack."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from tonearm.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, floor_div
from tonearm.plans.events import is_from_source, filter_not_null, union_by_source
from tonearm.storage.scratch import materialize

_TIME_BUCKET_MS = 10 * MINUTE_MS
# Timestamps from unset clocks or in epoch seconds fall below this and would mimic activity spikes.
_MIN_PLAUSIBLE_TIMESTAMP_MS = 365 * DAY_MS

# Maps each signal to the suspected cause of a high value.
SIGNALS = {
    "peak_parallel_sessions": "shared",
    "overlapping_slots": "shared",
    "peak_listens_per_slot": "automated",
    "peak_hours_per_day": "automated",
    "peak_failures_per_slot": "attacked",
    "untimed_failures": "attacked",
}
# Values more than this many deviations above the median are excluded from the baseline.
_CLIP_DEVIATIONS = 3
# Lower bound on the log-scale spread, for signals with near-zero variance across accounts.
_MIN_SPREAD = 0.4


def compute_account_signals(
    logins: DataFrame, listens: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Compute event counts, listen counts and `SIGNALS` per account using 10-minute buckets.

    Timestamps in epoch seconds are converted to milliseconds. Failed logins without a valid
    timestamp are a separate signal, so an attacker cannot evade detection with a wrong clock.
    """
    events = filter_not_null(
        union_by_source(logins=logins, listens=listens, page_views=page_views), "userId"
    )
    is_epoch_seconds = col("ts").between(
        _MIN_PLAUSIBLE_TIMESTAMP_MS // SECOND_MS, _MIN_PLAUSIBLE_TIMESTAMP_MS - 1
    )
    ts_ms = when(is_epoch_seconds, col("ts") * SECOND_MS).otherwise(col("ts"))
    time_bucket = when(
        ts_ms >= _MIN_PLAUSIBLE_TIMESTAMP_MS, floor_div(ts_ms, _TIME_BUCKET_MS)
    ).alias("slot")
    bucket_stats_df = events.groupBy("userId", time_bucket).agg(
        F.count("*").alias("events"),
        count_if(is_from_source("listens")).alias("listens"),
        count_if(~col("success")).alias("failures"),
        count_distinct("sessionId").alias("sessions"),
    )
    total_exprs = [F.sum(name).alias(name) for name in ("events", "listens")]
    daily_stats_df = bucket_stats_df.groupBy(
        "userId", floor_div("slot", DAY_MS // _TIME_BUCKET_MS).alias("day")
    ).agg(
        *total_exprs,
        F.max("sessions").alias("peak_parallel_sessions"),
        count_if(col("sessions") > 1).alias("overlapping_slots"),
        F.max("listens").alias("peak_listens_per_slot"),
        (F.count("*") * _TIME_BUCKET_MS / HOUR_MS).alias("peak_hours_per_day"),
        F.max("failures").alias("peak_failures_per_slot"),
    )
    has_valid_ts = col("day").isNotNull()
    signal_exprs = {name: when(has_valid_ts, col(name)) for name in SIGNALS}
    signal_exprs["untimed_failures"] = when(
        ~has_valid_ts, col("peak_failures_per_slot")
    )
    max_exprs = [
        F.max(expr.otherwise(0)).alias(name) for name, expr in signal_exprs.items()
    ]
    return daily_stats_df.groupBy("userId").agg(*total_exprs, *max_exprs)


def score_anomalies(signals: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each account by its largest signal deviation above the baseline.

    Each signal's baseline is estimated from a log-scale histogram over all accounts. Scores are
    in standard deviations. Accounts at or above `threshold` are `flagged`, with the most likely
    cause in `suspicion`.
    """
    signals = materialize(signals, "account-signals")
    (total_listens,) = signals.agg(F.sum("listens")).first()
    # Safe to collect: rounded logarithms of 64-bit counts give at most a few thousand bins.
    bins = (
        signals.unpivot([], list(SIGNALS), "signal", "value")
        .groupBy("signal", F.round(log1p("value"), 2))
        .count()
        .collect()
    )
    z_scores: dict[str, list[Column]] = {
        cause: [lit(0.0)] for cause in SIGNALS.values()
    }
    for name, cause in SIGNALS.items():
        median, spread = _estimate_baseline(
            {value: count for signal, value, count in bins if signal == name}
        )
        z_scores[cause].append((log1p(name) - median) / spread)

    cause_scores = {
        f"{cause}_score": greatest(*values) for cause, values in z_scores.items()
    }
    top_anomaly = greatest(
        *[
            struct(col(f"{cause}_score").alias("score"), lit(cause).alias("cause"))
            for cause in z_scores
        ]
    )
    is_flagged = top_anomaly["score"] >= threshold
    return signals.withColumns(cause_scores).withColumns(
        {
            "anomaly_score": top_anomaly["score"],
            "flagged": is_flagged,
            "suspicion": when(is_flagged, top_anomaly["cause"]),
            "listen_share": col("listens") / (total_listens or 1),
        }
    )


def _estimate_baseline(histogram: dict[float, int]) -> tuple[float, float]:
    """Estimate a signal's median and the spread above it using iterative sigma clipping.

    The spread starts at its minimum and grows until no more inliers are added. A fixed percentile
    would be skewed by an attack on a few percent of all accounts, masking the attack.
    """
    if not histogram:
        return 0.0, _MIN_SPREAD
    values, counts = np.array(sorted(histogram.items())).T
    median = values[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
    upper_deviations = (values - median).clip(min=0)
    spread = _MIN_SPREAD
    while True:
        is_inlier = upper_deviations <= _CLIP_DEVIATIONS * spread
        new_spread = np.sqrt(
            2 * np.average(upper_deviations[is_inlier] ** 2, weights=counts[is_inlier])
        )
        if new_spread <= spread:
            return float(median), float(spread)
        spread = new_spread
