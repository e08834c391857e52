from collections import Counter
from types import SimpleNamespace

import pytest

from tests.builders import append_messages, delete_last_commits, message
from tests.compare import collect_sorted_rows
from tonearm.plans.repair import repair_events
from tonearm.schemas import AUTH, LISTEN, MESSAGE_SCHEMA
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import ArchivedTopics, KafkaTopics
from tonearm.streaming.bronze import ingest, ingest_validated, read_quarantine
from tonearm.streaming.group import StreamGroup

NULL_ROW = (None, None, None, None)

# Synthetic payloads, many deliberately corrupted. Each case holds the payload, its decoded
# (`ts`, `lon`, `zip`, `success`) values and its quarantine reason (None if valid).
PAYLOADS = [
    (
        b'{"zip":"\\u00e9\\t","success":true,"lon":-7,"ts":1}',
        (1, -7.0, "é\t", True),
        None,
    ),
    (b' {"ts":2,"other":{"ts":9},"zip":null,"TS":"x"} ', (2, None, None, None), None),
    (b'{"ts":3,"zip":{"a":[1]}}', (3, None, '{"a":[1]}', None), None),
    (b'{"ts":9223372036854775807,"zip":501}', (2**63 - 1, None, "501", None), None),
    (b"{}", NULL_ROW, None),
    (b'{"ts":"12","zip":"a"}', (None, None, "a", None), "wrong_type"),
    (b'{"ts":1.0,"zip":"b"}', (None, None, "b", None), "wrong_type"),
    (b'{"ts":9223372036854775808,"zip":"c"}', (None, None, "c", None), "wrong_type"),
    (b'{"ts":{"ms":1},"zip":"d"}', (None, None, "d", None), "wrong_type"),
    (b'{"ts":4,"lon":"NaN"}', (4, None, None, None), "wrong_type"),
    (b'{"ts":5,"success":"true"}', (5, None, None, None), "wrong_type"),
    (b'{"ts":6,"zip":"cut of', NULL_ROW, "malformed"),
    (b'{"ts":7,"zip":"\xff"}', NULL_ROW, "malformed"),
    (b'{"ts":8,"zip":"bad escape\\q}', NULL_ROW, "malformed"),
    (b'{"ts":9,"lon":[1,,2],"zip":"e"}', NULL_ROW, "malformed"),
    (b'[{"ts":10}]', NULL_ROW, "malformed"),
    (b"null", NULL_ROW, "malformed"),
    (b"service unavailable", NULL_ROW, "malformed"),
    (b" \r\n\t", NULL_ROW, "empty"),
    (b"", NULL_ROW, "empty"),
    (None, NULL_ROW, "empty"),
]


def read_decoded_logins(spark, lake) -> list[tuple]:
    return collect_sorted_rows(
        Bronze(spark, lake.bronze).logins.select("ts", "lon", "zip", "success")
    )


def test_ingestion_is_exactly_once_across_crashes_and_restarts(spark, inbox, lake):
    for batch in (PAYLOADS[:8], PAYLOADS[8:], []):
        append_messages(inbox, AUTH, [message(payload) for payload, _, _ in batch])
        delete_last_commits(lake.checkpoints)
        with StreamGroup(lake.checkpoints) as streams:
            ingest(streams, ArchivedTopics(spark, inbox), lake.bronze, [AUTH])
    assert Counter(read_decoded_logins(spark, lake)) == Counter(
        row for _, row, _ in PAYLOADS
    )


def test_each_message_is_ingested_or_quarantined_exactly_once(spark, inbox, lake):
    for batch in (PAYLOADS[::2], PAYLOADS[1::2]):
        append_messages(inbox, AUTH, [message(payload) for payload, _, _ in batch])
        delete_last_commits(lake.checkpoints)
        with StreamGroup(lake.checkpoints) as streams:
            topics = ArchivedTopics(spark, inbox)
            ingest_validated(streams, topics, lake.bronze, lake.quarantine, [AUTH])

    quarantined = read_quarantine(spark, lake.quarantine, [AUTH]).select(
        "value", "reason"
    )
    assert Counter(read_decoded_logins(spark, lake)) == Counter(
        row for _, row, reason in PAYLOADS if not reason
    )
    assert Counter(collect_sorted_rows(quarantined)) == Counter(
        (raw, reason) for raw, _, reason in PAYLOADS if reason
    )


def test_repairs_only_unambiguous_values(spark, inbox):
    # Synthetic payloads: the first three are repairable; the rest must not be repaired.
    payloads = [
        {"ts": "12", "lon": "-7.5", "zip": "a"},
        {"ts": "1970-01-01T01:00:00.025+01:00", "lon": 1},
        {"ts": 30, "success": "false"},
        {"ts": "1970-01-01T01:00:00"},
        {"ts": "12", "userId": 1.5},
        {"ts": "9223372036854775808"},
        {"ts": " 12"},
        {"ts": 12},
        b'{"ts":"12"',
    ]
    append_messages(inbox, AUTH, map(message, payloads))
    repaired = repair_events(ArchivedTopics(spark, inbox).read(AUTH), AUTH)
    assert collect_sorted_rows(
        repaired.select("ts", "lon", "zip", "success", "repaired_fields")
    ) == [
        (12, -7.5, "a", None, "lon,ts"),
        (25, 1.0, None, None, "ts"),
        (30, None, None, False, "success"),
    ]


@pytest.mark.parametrize("method", ["read", "stream"])
def test_kafka_source_reads_from_earliest_offsets_and_returns_message_schema(
    spark, method
):
    record_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    captured_options = {}

    def load(**options):
        captured_options.update(options)
        return spark.createDataFrame([], record_schema)

    reader = SimpleNamespace(load=load)
    session = SimpleNamespace(read=reader, readStream=reader)
    topics = KafkaTopics(
        session, "broker.example:9092", {"maxOffsetsPerTrigger": "1000"}
    )

    assert getattr(topics, method)(LISTEN).schema == MESSAGE_SCHEMA
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "listen_events",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "1000",
    }
