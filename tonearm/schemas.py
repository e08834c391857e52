"""Schema definitions for all topics, bronze tables and silver tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A column has the same type in every table. `ts` and `registration` are epoch milliseconds.
_COLUMNS_BY_TYPE = {
    LongType(): "ts sessionId itemInSession userId registration status partition_id msg_offset",
    StringType(): "level city zip state userAgent lastName firstName gender auth artist song "
    "page method",
    DoubleType(): "lon lat duration",
    BooleanType(): "success",
    TimestampType(): "ts_ts arrived_at",
    IntegerType(): "year month day hour minute",
    BinaryType(): "msg_key value",
}
_TYPE_BY_COLUMN = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}


def _build_schema(column_names: str) -> StructType:
    return StructType(
        [StructField(name, _TYPE_BY_COLUMN[name]) for name in column_names.split()]
    )


@dataclass(frozen=True)
class EventKind:
    """An event type and the schema shared by its JSON payload and bronze table."""

    name: str
    schema: StructType

    @property
    def table(self) -> str:
        """Name of both the bronze table and the Kafka topic."""
        return f"{self.name}_events"

    @property
    def topic(self) -> str:
        """Name of the raw message table."""
        return f"{self.name}_topic"


# The fields that clients send with every event, in column order.
_CLIENT_FIELDS = (
    "level itemInSession city zip state userAgent lon lat "
    "userId lastName firstName gender registration"
)

AUTH = EventKind("auth", _build_schema(f"ts sessionId {_CLIENT_FIELDS} success"))
LISTEN = EventKind(
    "listen", _build_schema(f"artist song duration ts sessionId auth {_CLIENT_FIELDS}")
)
PAGE_VIEW = EventKind(
    "page_view", _build_schema(f"ts sessionId page auth method status {_CLIENT_FIELDS}")
)
STATUS_CHANGE = EventKind(
    "status_change", _build_schema(f"ts sessionId auth {_CLIENT_FIELDS}")
)
EVENT_KINDS = (AUTH, LISTEN, PAGE_VIEW, STATUS_CHANGE)

MESSAGE_SCHEMA = _build_schema("msg_offset partition_id arrived_at msg_key value")

SILVER_SCHEMAS = {
    "fact_auth_events": _build_schema("ts ts_ts userId sessionId level success"),
    "fact_listen_events": _build_schema(
        "ts ts_ts userId sessionId song artist duration level"
    ),
    "fact_page_view_events": _build_schema(
        "ts ts_ts userId sessionId page method status level"
    ),
    "dim_user": _build_schema("userId firstName lastName gender level registration"),
    "dim_song": _build_schema("song artist duration"),
    "dim_location": _build_schema("city state zip lon lat"),
    "dim_time": _build_schema("ts ts_ts year month day hour minute"),
}

MESSAGE_KEY = ("partition_id", "msg_offset")
SESSION_KEY = ("userId", "sessionId")
SONG_KEY = ("song", "artist")
LOCATION_KEY = ("city", "state", "zip")
LISTEN_KEY = ("userId", "sessionId", "itemInSession", "ts")
LISTEN_ATTRIBUTES = ("song", "artist", "duration", "level")
USER_ATTRIBUTES = ("firstName", "lastName", "gender", "level", "registration")

# Values of `level` and `page` that jobs filter on. Matching is case- and whitespace-sensitive.
FREE = "free"
PAID = "paid"
PLAY_PAGE = "Play"
