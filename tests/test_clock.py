from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import lit

from tests.awkward import GREATEST_LONG, LEAST_LONG
from tests.builders import to_epoch_ms
from tests.compare import collect_sorted_rows
from tonearm.functions import clock

TIMESTAMPS_MS = [
    0,
    -1,
    -999,
    -1_000,
    -1_500,
    to_epoch_ms("2024-12-30T23:59:59.999"),
    to_epoch_ms("2025-11-02T04:30"),
]
TIMESTAMPS_MS += [clock.MIN_TIMESTAMP_MS, clock.MAX_TIMESTAMP_MS]
OUT_OF_RANGE_TIMESTAMPS_MS = [
    LEAST_LONG,
    clock.MIN_TIMESTAMP_MS - 1,
    clock.MAX_TIMESTAMP_MS + 1,
    GREATEST_LONG,
]


def evaluate_columns(spark, timestamps, *columns):
    df = spark.createDataFrame([(timestamp,) for timestamp in timestamps], "ts long")
    return {
        ts: values for ts, *values in collect_sorted_rows(df.select("ts", *columns))
    }


def test_calendar_fields_use_utc_seconds_truncated_toward_zero(spark):
    event_date = clock.event_date()
    actual = evaluate_columns(
        spark,
        TIMESTAMPS_MS,
        event_date,
        clock.event_hour(),
        clock.event_minute(),
        clock.week_start(event_date),
    )
    for ts in TIMESTAMPS_MS:
        expected = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=int(ts / 1000))
        monday = expected.date() - timedelta(expected.weekday())
        assert actual[ts] == [expected.date(), expected.hour, expected.minute, monday]


def test_out_of_range_timestamps_yield_null_time_and_date(spark):
    actual = evaluate_columns(
        spark,
        [None, *OUT_OF_RANGE_TIMESTAMPS_MS],
        clock.event_time(),
        clock.event_date(),
    )
    assert all(values == [None, None] for values in actual.values())


def test_arithmetic_is_exact_at_int64_bounds(spark):
    actual = evaluate_columns(
        spark,
        TIMESTAMPS_MS + OUT_OF_RANGE_TIMESTAMPS_MS,
        clock.floor_div("ts", 1_000),
        clock.saturating_add("ts", 5),
        clock.saturating_add("ts", -5),
        clock.intervals_between(lit(-7), "ts", 1_000),
        clock.elapsed_ms(lit(LEAST_LONG), "ts"),
    )
    for ts, values in actual.items():
        later = min(ts + 5, GREATEST_LONG)
        earlier = max(ts - 5, LEAST_LONG)
        assert values == [
            ts // 1_000,
            later,
            earlier,
            (ts + 7) // 1_000,
            float(ts - LEAST_LONG),
        ]


def test_partition_week_is_non_null_and_monotonic(spark):
    actual = evaluate_columns(
        spark,
        [None, *TIMESTAMPS_MS, *OUT_OF_RANGE_TIMESTAMPS_MS],
        clock.partition_week(),
    )
    weeks = [week for (week,) in actual.values()]
    assert weeks == sorted(weeks)
    assert (weeks[0], weeks[-1]) == (date.min, date(9999, 12, 27))
