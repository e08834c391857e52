"""Test the models: deterministic outputs against SQL, and quality against simple baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import events, to_epoch_ms
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tonearm.functions.clock import DAY_MS, MINUTE_MS, midnight_ms
from tonearm.learning import anomalies, forecast, propensity, recommendations
from tonearm.learning.segments import DAYPART_SHARE_COLUMNS
from tonearm.queries import predictions
from tonearm.schemas import AUTH, LISTEN
from tonearm.sources.tables import Bronze

CUTOFF = midnight_ms(predictions.DEFAULT_CUTOFF)
LOOKBACK_FILTER = f"ts >= {CUTOFF - 56 * DAY_MS} AND ts < {CUTOFF}"
OUTCOME_FILTER = f"ts >= {CUTOFF} AND ts < {CUTOFF + 28 * DAY_MS}"


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_songs_by_user(data_dir: str, condition: str) -> dict[int, set]:
    sql = f"SELECT DISTINCT userId, song, artist FROM ${{listens}} WHERE {condition}"
    songs_by_user = defaultdict(set)
    for user, *song in collect_sorted_rows(run_sql(data_dir, sql)):
        if None not in song:
            songs_by_user[user].add(tuple(song))
    return songs_by_user


def collect_recommendations(spark, data_dir: str) -> dict[int, dict]:
    recs_by_user = defaultdict(dict)
    for user, position, *song, score in collect_sorted_rows(
        predictions.song_recommendations(spark, data_dir)
    ):
        recs_by_user[user][tuple(song)] = score
        assert position == len(recs_by_user[user])
    return recs_by_user


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_recommendations_match_brute_force_top_k(spark, folders, data):
    history = get_songs_by_user(folders[data], f"ts < {CUTOFF}")
    recs_by_user = collect_recommendations(spark, folders[data])
    listener_counts = Counter(song for songs in history.values() for song in songs)
    artist_counts = Counter(artist for _, artist in listener_counts.elements())
    prior = recommendations.PRIOR_SONGS
    for user, songs in history.items():
        user_artist_counts = Counter(artist for _, artist in songs)
        affinity = {
            artist: (
                user_artist_counts[artist] + prior * total / listener_counts.total()
            )
            / (len(songs) + prior)
            for artist, total in artist_counts.items()
        }
        scores = {
            song: affinity[song[1]] * n / artist_counts[song[1]]
            for song, n in listener_counts.items()
        }
        top_scores = sorted(
            (scores[song] for song in scores.keys() - songs), reverse=True
        )[:10]
        assert list(recs_by_user[user].values()) == pytest.approx(top_scores)
        assert [
            scores[song] for song in recs_by_user[user] if song not in songs
        ] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline_after_cutoff(spark, folders):
    history = get_songs_by_user(folders["large"], f"ts < {CUTOFF}")
    holdout = get_songs_by_user(folders["large"], f"ts >= {CUTOFF}")
    recs_by_user = collect_recommendations(spark, folders["large"])
    listener_counts = Counter(song for songs in history.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    def recommend_popular(songs: set) -> list:
        return [song for song in popular_songs[: len(songs) + 10] if song not in songs][
            :10
        ]

    hits = sum(not holdout[user].isdisjoint(recs_by_user[user]) for user in history)
    baseline_hits = sum(
        not holdout[user].isdisjoint(recommend_popular(songs))
        for user, songs in history.items()
    )
    assert hits >= 1.3 * baseline_hits


CHURN_SQL = f"""
    SELECT userId, userId % 5 = 0 AS held_out, count(*) FILTER ({OUTCOME_FILTER}) = 0 AS churned,
        -max(ts) FILTER ({LOOKBACK_FILTER}) AS baseline
    FROM ${{listens}} GROUP BY userId HAVING baseline IS NOT NULL
"""
UPGRADE_SQL = f"""
    SELECT userId, userId % 5 = 0 AS held_out,
        EXISTS (
            FROM status_change_events WHERE userId = seen.userId AND level = 'paid' AND {OUTCOME_FILTER}
        ) AS upgraded,
        count(*) AS baseline
    FROM ${{page_views}} AS seen WHERE level IN ('free', 'paid') AND {LOOKBACK_FILTER}
    GROUP BY userId HAVING last(level ORDER BY ts, level) = 'free'
"""


@pytest.mark.parametrize("data", ["large", "awkward"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (predictions.listener_churn_prediction, CHURN_SQL),
        (predictions.upgrade_propensity, UPGRADE_SQL),
    ],
    ids=["churn", "upgrade"],
)
def test_propensity_scores_cover_eligible_users_and_meet_baseline_auc(
    spark, folders, query, sql, data
):
    actual = query(spark, folders[data]).toArrow().sort_by("userId")
    expected = run_sql(folders[data], sql).sort_by("userId")
    assert_tables_equal(actual.select([0, 1, 2]), expected.select([0, 1, 2]))
    assert all(0 <= score <= 1 for score in actual[3].to_pylist())
    if data == "large":
        actual, expected = (
            table.filter(table["held_out"]) for table in (actual, expected)
        )
        baseline_auc = compute_roc_auc(expected[2], expected["baseline"])
        assert compute_roc_auc(actual[2], actual[3]) >= baseline_auc - 0.02


def test_post_cutoff_holdout_events_do_not_leak_into_churn_scores(spark, folders):
    bronze = Bronze(spark, folders["medium"])
    is_before_cutoff = col("ts") < CUTOFF
    is_training_user = col("userId") % 5 != 0
    full_scores, filtered_scores = (
        propensity.predict_churn(listens, views, predictions.DEFAULT_CUTOFF).drop(
            "churned"
        )
        for listens, views in (
            (bronze.listens, bronze.page_views),
            (
                bronze.listens.where(is_before_cutoff | is_training_user),
                bronze.page_views.where(is_before_cutoff),
            ),
        )
    )
    assert_tables_equal(filtered_scores, full_scores)


@pytest.mark.parametrize("data", ["large", "awkward"])
def test_segment_inertia_does_not_exceed_dominant_daypart_baseline(
    spark, folders, data
):
    actual = predictions.listener_segments(spark, folders[data])
    share_exprs = ", ".join(
        f"avg((hour(ts_ts) // 6 = {n})::INT) AS {s}"
        for n, s in enumerate(DAYPART_SHARE_COLUMNS)
    )
    sql = f"SELECT userId, {share_exprs} FROM ${{listens}} WHERE ts_ts IS NOT NULL GROUP BY ALL"
    assert_tables_equal(actual.drop("segment"), run_sql(folders[data], sql))

    users = actual.toPandas()
    features = users[list(DAYPART_SHARE_COLUMNS)]

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(users.segment) <= {0, 1, 2, 3}
    assert users.groupby(list(DAYPART_SHARE_COLUMNS)).segment.nunique().max() == 1
    assert compute_inertia(users.segment) <= compute_inertia(features.idxmax(axis=1))


@pytest.mark.parametrize("data", ["large", "awkward"])
def test_forecast_covers_every_state_and_beats_seasonal_naive_baseline(
    spark, folders, data
):
    actual = predictions.daily_listens_forecast(spark, folders[data])
    sql = """
        WITH heard AS (SELECT state, event_date - DATE '2026-02-02' AS day FROM ${listens})
        SELECT state, DATE '2026-02-02' + ahead::INT AS event_date,
            count(*) FILTER (day = ahead) AS actual_listens,
            count(*) FILTER (day = ahead % 7 - 7) AS baseline_listens
        FROM (SELECT DISTINCT state, unnest(range(14)) AS ahead FROM heard WHERE day < 0)
        JOIN heard USING (state)
        GROUP BY ALL
    """
    assert_tables_equal(actual.drop("forecast_listens"), run_sql(folders[data], sql))
    rows = actual.toPandas()
    assert (
        np.isfinite(rows.forecast_listens).all() and (rows.forecast_listens >= 0).all()
    )
    if data == "large":
        forecasts = rows[["forecast_listens", "baseline_listens"]]
        errors = forecasts.sub(rows.actual_listens, axis=0).abs()
        assert errors.forecast_listens.mean() <= 0.9 * errors.baseline_listens.mean()


def test_forecast_learns_weekly_seasonality(spark):
    monday = date(2026, 2, 2)
    history_dates = [monday - timedelta(days_ago) for days_ago in range(1, 113)]
    play_counts = {day: 30 if day.weekday() == 5 else 9 for day in history_dates}
    rows = [
        (1, "QA", midnight_ms(day))
        for day in history_dates
        for _ in range(play_counts[day])
    ]
    forecast_df = forecast.forecast_listens_by_state(
        events(spark, LISTEN, "userId state ts", *rows), monday, 7
    )
    predicted = [row[-1] for row in collect_sorted_rows(forecast_df)]
    assert predicted == pytest.approx([9, 9, 9, 9, 9, 30, 9], rel=0.1)


def test_forecast_uses_old_history_and_ignores_epoch_zero_timestamp(spark):
    monday = date(2026, 2, 2)
    rows = [
        (1, "QA", midnight_ms(monday - timedelta(days_ago)))
        for days_ago in range(200, 260)
    ] * 5
    listens = events(spark, LISTEN, "userId state ts", *rows, (1, "QA", 0))
    predicted = [
        row[-1]
        for row in collect_sorted_rows(
            forecast.forecast_listens_by_state(listens, monday, 7)
        )
    ]
    assert predicted == pytest.approx([5] * 7)


@pytest.mark.parametrize("listens_per_day", [1e4, 1e6, 1e8])
def test_forecast_beats_seasonal_naive_baseline_when_trend_dominates_noise(
    listens_per_day,
):
    days = np.arange(-112, 14)
    rate = (
        listens_per_day
        * (1 + ((days + 80) / 220) ** 2)
        * np.where(days % 7 < 5, 1.1, 0.75)
    )
    history, actual = np.split(
        np.random.default_rng(0).poisson(rate).astype(float), [112]
    )
    mae = np.abs(
        forecast.forecast_daily_totals(history, 14, days[:112]) - actual
    ).mean()
    assert mae <= 0.9 * np.abs(np.tile(history[-7:], 2) - actual).mean()


def test_injected_anomalies_are_classified_correctly_with_few_false_positives(
    spark, folders
):
    bronze = Bronze(spark, folders["large"])
    noon = to_epoch_ms("2026-01-10T12:00")
    shared_listens = [
        (-1, session, noon + n * 10 * MINUTE_MS)
        for session in range(4)
        for n in range(20)
    ]
    automated_listens = [(-2, 9, noon + n * 2_000) for n in range(600)]
    failed_logins = [(-3, noon + n * 1_000, False) for n in range(500)]
    failed_logins += [(-4, noon // 1_000 + n, False) for n in range(500)] + [
        (-5, 0, False)
    ] * 500
    listens = events(
        spark, LISTEN, "userId sessionId ts", *shared_listens, *automated_listens
    )
    signals = anomalies.compute_account_signals(
        bronze.logins.unionByName(
            events(spark, AUTH, "userId ts success", *failed_logins)
        ),
        bronze.listens.unionByName(listens),
        bronze.page_views,
    )
    scores = anomalies.score_anomalies(signals).toPandas().set_index("userId")
    assert scores.suspicion[[-1, -2, -3]].tolist() == [
        "shared",
        "automated",
        "attacked",
    ]
    assert scores.suspicion[[-4, -5]].tolist() == ["attacked", "attacked"]
    assert scores.suspicion[scores.listen_share.idxmax()] == "shared"

    # The dataset also has its own failed-login bursts, which the alert rule detects independently.
    alerts_sql = "SELECT userId, max(failures) failures FROM ${login_failure_alerts_stream} GROUP BY 1"
    max_failures = (
        run_sql(folders["large"], alerts_sql).to_pandas().set_index("userId").failures
    )
    assert scores.flagged[max_failures.index[max_failures >= 10]].mean() > 0.9
    assert set(scores.index[scores.suspicion == "attacked"]) <= {
        -3,
        -4,
        -5,
        *max_failures.index,
    }
    assert scores.flagged.drop(max_failures.index).mean() < 0.02


def test_every_account_gets_a_finite_anomaly_score(spark, folders):
    actual = predictions.account_anomaly_scores(spark, folders["awkward"])
    sql = "SELECT userId, count(*) AS events FROM ${activity} GROUP BY ALL"
    assert_tables_equal(
        actual.select("userId", "events"), run_sql(folders["awkward"], sql)
    )
    assert np.isfinite(actual.toPandas().anomaly_score).all()
