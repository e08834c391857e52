"""Tests for audits and reports on small inputs with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import unix_millis

from tests.builders import append_messages, events, message, to_epoch_ms
from tests.compare import collect_sorted_rows
from tonearm.functions.clock import DAY_MS, MAX_TIMESTAMP_MS
from tonearm.plans import (
    catalogue,
    reliability,
    subscriptions,
    table_audits,
    topic_audits,
)
from tonearm.plans.playback import build_playbacks, skip_rates
from tonearm.schemas import AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE
from tonearm.sources.topics import ArchivedTopics

NOON = to_epoch_ms("2026-03-01T12:00")


def test_canonical_song_map_normalizes_only_case_whitespace_and_unicode_form(spark):
    titles = ["Café", "Café", " CAFE\u0301 ", "Cafe", "びょういん", "びよういん"]
    listens = events(
        spark, LISTEN, "userId artist song", *[(1, "a", title) for title in titles]
    )
    actual = catalogue.build_canonical_song_map(listens).select(
        "song", "canonical_song", "canonical_plays"
    )
    assert collect_sorted_rows(actual) == [
        (" CAFE\u0301 ", "Café", 3),
        ("Cafe", "Cafe", 1),
        ("Café", "Café", 3),
        ("びょういん", "びょういん", 1),
        ("びよういん", "びよういん", 1),
    ]


def test_unsequenced_page_views_are_not_counted_as_lost(spark):
    late_start_rows = [(1, 3, NOON), (1, 4, NOON), (1, 4, NOON)]
    clock_error_rows = [(2, 0, 0), (2, 1, NOON), (2, 2, NOON)]
    unsequenced_rows = [(None, 1, NOON), (None, 1, NOON), (1, -7, NOON)]
    rows = [*late_start_rows, *clock_error_rows, *unsequenced_rows]
    actual = reliability.event_loss(
        events(spark, PAGE_VIEW, "sessionId itemInSession ts", *rows)
    )
    assert collect_sorted_rows(actual) == [
        (date(2026, 3, 1), 2, 1, 5, 1, 3, 1, 1, 1, 1 / 8)
    ]


def test_outage_lasts_until_service_recovers(spark):
    statuses_by_slot = {0: [500, 503], 2: [200], 4: [500], 5: [200] * 5}
    statuses_by_slot |= {6: [500] * 2, 15: [500] * 2, 40: [500]}
    slot_ms = reliability.OUTAGE_SLOT_MS
    rows = [
        (n, slot * slot_ms, s)
        for slot, statuses in statuses_by_slot.items()
        for n, s in enumerate(statuses)
    ]
    actual = reliability.detect_outages(
        events(spark, PAGE_VIEW, "userId ts status", *rows)
    )
    slot_columns = {
        name: unix_millis(name) / slot_ms for name in ("outage_start", "outage_end")
    }
    expected = [(0, 5, 3, 3, 2), (6, 7, 2, 2, 2), (15, 16, 2, 2, 2)]
    assert collect_sorted_rows(actual.withColumns(slot_columns)) == expected


def test_paid_event_with_out_of_range_timestamp_counts_as_conversion(spark):
    invalid_ts = MAX_TIMESTAMP_MS + 1
    rows = [
        (1, 0, "free"),
        (1, invalid_ts, "paid"),
        (2, 0, "free"),
        (3, invalid_ts, "free"),
    ]
    logins = events(spark, AUTH, "userId ts level", *rows)
    observations = subscriptions.get_plan_observations(
        logins, events(spark, STATUS_CHANGE)
    )
    expected = (date(1970, 1, 1), 2, 1, 0.5, invalid_ts / DAY_MS)
    assert collect_sorted_rows(subscriptions.conversion_by_cohort(observations)) == [
        expected
    ]


def test_clock_audit_classifies_each_timestamp_error(spark, inbox):
    timestamps = [
        NOON,
        NOON - DAY_MS,
        None,
        0,
        -1,
        NOON // 1000,
        NOON + DAY_MS,
        NOON - 400 * DAY_MS,
    ]
    append_messages(
        inbox,
        AUTH,
        [message({"userAgent": "app", "ts": ts}, NOON) for ts in timestamps],
    )
    actual = topic_audits.clock_audit(ArchivedTopics(spark, inbox).read(AUTH))
    assert collect_sorted_rows(actual) == [("app", 7, 2, 1, 1, 1, 5 / 7)]


def test_compare_marts_detects_missing_rows_and_mismatches_but_ignores_rounding(spark):
    def make_measures(**values):
        rows = [("mart", key, "measure", value) for key, value in values.items()]
        return spark.createDataFrame(
            rows, ["mart", "group_key", "measure", "measure_value"]
        )

    job_df = make_measures(a=1.0, b=None, c=2.0, d=None, only_here=4.0)
    model_df = make_measures(a=1.0 + 1e-12, b=None, c=3.0, d=0.0)
    actual = collect_sorted_rows(table_audits.compare_marts(job_df, model_df))
    assert actual == [("mart", "measure", 5, 4, 3, 7.0, pytest.approx(4.0))]


def test_skip_rates_count_only_plays_with_a_known_end(spark):
    rows = [(1, 1, second * 1000, "s", "a", 100) for second in (0, 50, 150)]
    listens = events(spark, LISTEN, "userId sessionId ts song artist duration", *rows)
    assert collect_sorted_rows(skip_rates(build_playbacks(listens))) == [
        ("s", "a", 3, 2, 1, 0.5, 0.75)
    ]
