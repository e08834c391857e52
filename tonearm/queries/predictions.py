"""Predictions from fitted models. The default dates run backtests on winter 2026."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tonearm.learning import anomalies, forecast, propensity, recommendations, segments
from tonearm.sources.tables import Bronze

DEFAULT_CUTOFF = date(2026, 1, 19)
DEFAULT_FORECAST_START = date(2026, 2, 2)


def song_recommendations(
    spark: SparkSession, data_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten songs per user, excluding songs they played before the cutoff."""
    return recommendations.recommend_songs(Bronze(spark, data_folder).listens, cutoff)


def listener_churn_prediction(
    spark: SparkSession, data_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recent listener's churn probability (no listens in the next four weeks)."""
    bronze = Bronze(spark, data_folder)
    return propensity.predict_churn(bronze.listens, bronze.page_views, cutoff)


def upgrade_propensity(
    spark: SparkSession, data_folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each free user's probability of upgrading to paid within four weeks."""
    bronze = Bronze(spark, data_folder)
    return propensity.predict_upgrades(bronze.page_views, bronze.plan_changes, cutoff)


def daily_listens_forecast(
    spark: SparkSession, data_folder: str, first_day: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily listens per state, alongside the baseline and actuals."""
    return forecast.forecast_listens_by_state(
        Bronze(spark, data_folder).listens, first_day
    )


def listener_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster listeners into four segments by their time-of-day listening patterns."""
    return segments.segment_listeners(Bronze(spark, data_folder).listens)


def account_anomaly_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute account anomaly scores and flag suspected sharing, automation or attacks."""
    bronze = Bronze(spark, data_folder)
    signals_df = anomalies.compute_account_signals(
        bronze.logins, bronze.listens, bronze.page_views
    )
    return anomalies.score_anomalies(signals_df)
