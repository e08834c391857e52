"""Silver star schema: three fact tables and four dimensions, built from events with a user ID."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions import clock
from tonearm.operators.dedupe import least_per_key
from tonearm.operators.joins import union_all
from tonearm.plans.events import filter_not_null
from tonearm.schemas import (
    AUTH,
    LISTEN,
    PAGE_VIEW,
    LOCATION_KEY,
    SILVER_SCHEMAS,
    SONG_KEY,
    USER_ATTRIBUTES,
    EventKind,
)

FACTS = {f"fact_{kind.table}": kind for kind in (AUTH, LISTEN, PAGE_VIEW)}


def fact_fields(kind: EventKind) -> list[str]:
    """Return the event fields used to build the fact table for `kind`."""
    return [
        name
        for name in SILVER_SCHEMAS[f"fact_{kind.table}"].names
        if name in kind.schema.names
    ]


def build_fact(events: DataFrame, kind: EventKind) -> DataFrame:
    """Build a fact from events with a user ID, keeping duplicates and adding timestamp `ts_ts`."""
    columns = SILVER_SCHEMAS[f"fact_{kind.table}"].names
    return (
        filter_not_null(events, "userId")
        .withColumn("ts_ts", clock.event_time())
        .select(*columns)
    )


def _get_earliest_per_key(
    events: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the attributes of each key's earliest event, breaking ties by attribute values."""
    # Selecting the earliest row requires a sort, so pre-aggregate to each key's distinct versions.
    versions = (
        filter_not_null(events, "userId")
        .groupBy(*keys, *attributes)
        .agg(F.min("ts").alias("ts"))
    )
    return least_per_key(versions, keys, ["ts", *attributes]).drop("ts")


def dim_user(logins: DataFrame) -> DataFrame:
    """Return one row per user, with the attributes of their earliest login attempt."""
    return _get_earliest_per_key(logins, ["userId"], USER_ATTRIBUTES)


def dim_song(listens: DataFrame) -> DataFrame:
    """Return one row per title and artist, with the duration of its earliest listen."""
    return _get_earliest_per_key(listens, SONG_KEY, ["duration"])


def dim_location(logins: DataFrame) -> DataFrame:
    """Return one row per location, with the coordinates of its earliest login attempt."""
    return _get_earliest_per_key(logins, LOCATION_KEY, ["lon", "lat"])


def dim_time(events: DataFrame) -> DataFrame:
    """Return one row per distinct event timestamp, at millisecond grain."""
    return with_calendar_fields(
        filter_not_null(events, "userId").select("ts").distinct()
    )


def with_calendar_fields(timestamps: DataFrame) -> DataFrame:
    """Return each `ts` with its second-precision timestamp and UTC calendar fields."""
    return timestamps.select(
        "ts",
        clock.event_time().alias("ts_ts"),
        *clock.date_parts(clock.event_date()),
        clock.event_hour().alias("hour"),
        clock.event_minute().alias("minute"),
    )


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table: its build function, source events, keys and attributes."""

    build: Callable[[DataFrame], DataFrame]
    sources: Sequence[EventKind]
    keys: Sequence[str]
    attributes: Sequence[str] = ()
    time: str | None = None

    def events(self, load: Callable[[EventKind], DataFrame]) -> DataFrame:
        """Union the source events for `build`, using `load` to read or stream each event kind."""
        columns = dict.fromkeys(["userId", "ts", *self.keys, *self.attributes])
        return union_all(load(kind).select(*columns) for kind in self.sources)


DIMENSIONS = {
    "dim_user": Dimension(dim_user, [AUTH], ["userId"], USER_ATTRIBUTES),
    "dim_song": Dimension(dim_song, [LISTEN], SONG_KEY, ["duration"]),
    "dim_location": Dimension(dim_location, [AUTH], LOCATION_KEY, ["lon", "lat"]),
    "dim_time": Dimension(dim_time, [AUTH, LISTEN, PAGE_VIEW], ["ts"], time="ts"),
}


def table(name: str, load: Callable[[EventKind], DataFrame]) -> DataFrame:
    """Build the named silver table in one batch, using `load` to read each event kind."""
    if name in FACTS:
        return build_fact(load(FACTS[name]), FACTS[name])
    dimension = DIMENSIONS[name]
    return dimension.build(dimension.events(load))
