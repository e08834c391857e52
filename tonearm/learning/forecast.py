"""Top-down forecast of daily listens per state.

Individual states are too noisy to estimate trend or weekly seasonality. Both are fitted to the
daily totals across all states, and the forecast is allocated by each state's recent share.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from tonearm.plans.events import get_dated_user_events, filter_not_null
from tonearm.storage.scratch import materialize

_SHARE_HALF_LIFE_DAYS = 28
# Candidate models for the totals: constant or linear trend, exponentially weighted by half-life.
_DEGREES = (0, 1)
_HALF_LIVES_DAYS = (4, 7, 14, 28)
_MIN_BACKTEST_HISTORY = 21
# Pseudocount added to each weekday so that sparse history cannot produce a zero seasonal factor.
_PRIOR_LISTENS = 20.0


def forecast_listens_by_state(
    listens: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast listens per known state for `horizon_days` from `start_date`, using all prior data.

    The result also includes actual listens and a seasonal naive baseline: the listens on the same
    weekday in the week before `start_date`.
    """
    daily_df = materialize(
        filter_not_null(get_dated_user_events(listens), "state")
        .groupBy("state", datediff("event_date", lit(start_date)).alias("day"))
        .agg(count("*").alias("listens"))
        .filter(col("day") < horizon_days),
        "state-days",
    )
    day = col("day")
    daily_listens = col("listens")
    daily_totals = (
        daily_df.filter(day < 0).groupBy("day").agg(F.sum("listens")).collect()
    )
    day_offsets, history = np.array(sorted(daily_totals) or [(-1, 0)]).T

    weighted_total = (
        float(history @ _compute_decay_weights(day_offsets, _SHARE_HALF_LIFE_DAYS))
        or 1.0
    )
    weighted_listens = daily_listens * F.pow(
        2, (day - int(day_offsets[-1])) / _SHARE_HALF_LIFE_DAYS
    )
    actuals_entry = when(day >= -7, struct(day, daily_listens))
    state_stats_df = daily_df.groupBy("state").agg(
        F.min("day").alias("first_seen"),
        (F.sum(when(day < 0, weighted_listens).otherwise(0)) / weighted_total).alias(
            "share"
        ),
        map_from_entries(collect_list(actuals_entry)).alias("by_day"),
    )

    def get_listen_count(offset: Column) -> Column:
        return coalesce(col("by_day")[offset], lit(0))

    forecast_totals = posexplode(
        lit(forecast_daily_totals(history, horizon_days, day_offsets))
    ).alias("day", "total")
    return (
        state_stats_df.filter(col("first_seen") < 0)
        .select("*", forecast_totals)
        .select(
            "state",
            date_add(lit(start_date), day).alias("event_date"),
            get_listen_count(day).alias("actual_listens"),
            get_listen_count(day % 7 - 7).alias("baseline_listens"),
            (col("share") * col("total")).alias("forecast_listens"),
        )
    )


def forecast_daily_totals(
    history: np.ndarray, horizon_days: int, day_offsets: np.ndarray
) -> np.ndarray:
    """Forecast daily totals from day 0, given `history` at ascending, negative `day_offsets`.

    Missing days are not zero-filled, so an invalid 1970 timestamp does not add decades of zeros.
    Candidate models are weighted by backtest accuracy, which favors a constant level with a long
    half-life for noisy series and a responsive trend for smooth ones.
    """
    weekday_factors = _compute_weekday_factors(day_offsets, history)
    deseasonalized = history / weekday_factors[day_offsets % 7]
    backtest_origins = [
        n
        for n in range(_MIN_BACKTEST_HISTORY, len(deseasonalized) - horizon_days + 1)
        if np.diff(day_offsets[n - _MIN_BACKTEST_HISTORY : n + horizon_days]).max() <= 7
    ]
    param_grid = list(product(_DEGREES if backtest_origins else [0], _HALF_LIVES_DAYS))

    def fit_predict(
        train_size: int, target_offsets: np.ndarray, degree: int, half_life: int
    ) -> np.ndarray:
        weights = np.sqrt(_compute_decay_weights(day_offsets[:train_size], half_life))
        return np.polyval(
            np.polyfit(
                day_offsets[:train_size], deseasonalized[:train_size], degree, w=weights
            ),
            target_offsets,
        ).clip(min=0)

    def compute_model_weight(params: tuple[int, int]) -> float:
        errors = [
            fit_predict(n, day_offsets[n : n + horizon_days], *params)
            - deseasonalized[n : n + horizon_days]
            for n in backtest_origins
        ]
        return (1 + sum(error.mean() ** 2 for error in errors)) ** -2

    forecasts = [
        fit_predict(len(deseasonalized), np.arange(horizon_days), *params)
        for params in param_grid
    ]
    ensemble_forecast = np.average(
        forecasts,
        axis=0,
        weights=[compute_model_weight(params) for params in param_grid],
    )
    return ensemble_forecast * weekday_factors[np.arange(horizon_days) % 7]


def _compute_decay_weights(day_offsets: np.ndarray, half_life: int) -> np.ndarray:
    return 2 ** ((day_offsets - day_offsets[-1]) / half_life)


def _compute_weekday_factors(
    day_offsets: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """Compute seasonal factors for days 0 to 6, relative to a centered 7-day moving average."""
    window_starts = np.clip(
        day_offsets - 3, day_offsets[0], max(day_offsets[-1] - 6, day_offsets[0])
    )
    moving_avg = [
        history[slice(*np.searchsorted(day_offsets, [day, day + 7]))].mean()
        for day in window_starts
    ]
    observed, expected = (
        np.bincount(day_offsets % 7, counts, minlength=7)
        for counts in (history, moving_avg)
    )
    return (observed + _PRIOR_LISTENS) / (expected + _PRIOR_LISTENS)
