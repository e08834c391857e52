import pytest
from pyspark.sql.types import StructType

from tests.builders import append_messages, delete_last_commits, message
from tests.compare import assert_tables_equal, collect_sorted_rows
from tonearm.cli.parser import main
from tonearm.schemas import LISTEN
from tonearm.sources.topics import ArchivedTopics
from tonearm.streaming.evolution import EvolvingBronze, migrate, recovery_report
from tonearm.streaming.group import StreamGroup

APP_SCHEMA = StructType().add("app", "string")
# Synthetic payloads: a duplicated event, an event missing the new field, and truncated JSON.
INITIAL_PAYLOADS = [
    {"userId": 1, "app": "a"},
    {"userId": 1, "app": "a"},
    {"userId": 2},
    b'{"app": "x", ',
]


@pytest.fixture
def bronze(spark, lake) -> EvolvingBronze:
    return EvolvingBronze(spark, lake.bronze, LISTEN)


@pytest.fixture
def topics(spark, inbox) -> ArchivedTopics:
    return ArchivedTopics(spark, inbox)


@pytest.fixture
def send(bronze, topics, lake):
    def append_and_ingest(*payloads) -> None:
        append_messages(topics.folder, LISTEN, map(message, payloads))
        with StreamGroup(lake.checkpoints) as streams:
            bronze.ingest(streams, topics)

    return append_and_ingest


def test_migrated_table_matches_fresh_ingest_with_new_schema(
    bronze, topics, lake, send
):
    send(*INITIAL_PAYLOADS)
    append_messages(topics.folder, LISTEN, [message({"userId": 3, "app": "a"})])
    before, after = migrate(topics, LISTEN, APP_SCHEMA, lake.bronze, lake.checkpoints)
    assert collect_sorted_rows(recovery_report(before, after, "app")) == [
        (None, 4, 2, 1),
        ("a", 1, 3, 2),
    ]
    assert after.columns == [*LISTEN.schema.names, "app"]
    (unchanged_file,) = set(before.inputFiles()) & set(after.inputFiles())
    assert "batch_id=1" in unchanged_file

    version = bronze.table.current()
    migrate(topics, LISTEN, APP_SCHEMA, lake.bronze, lake.checkpoints)
    assert bronze.table.current() == version
    assert_tables_equal(
        after,
        migrate(topics, LISTEN, APP_SCHEMA, lake.live, f"{lake.live}/checkpoints")[1],
    )


def test_interrupted_replay_completes_on_retry_and_stream_resumes(
    bronze, topics, lake, send, monkeypatch
):
    send({"userId": 1, "app": "a"})
    send({"userId": 2, "app": "b"})
    bronze.add_fields(APP_SCHEMA)
    original_commit = bronze.table.commit
    max_version = bronze.table.current().number + 1

    def commit_once(pending_version) -> None:
        if pending_version.number > max_version:
            raise OSError("interrupted")
        original_commit(pending_version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(bronze.table, "commit", commit_once)
        bronze.replay(topics, batches_per_step=1)
    assert collect_sorted_rows(bronze.read().select("userId", "app")) == [
        (1, "a"),
        (2, None),
    ]

    bronze.replay(topics)
    delete_last_commits(lake.checkpoints)
    send({"userId": 3, "app": "c"})
    assert collect_sorted_rows(bronze.read().select("userId", "app")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_replay_preserves_row_when_source_message_has_expired(
    spark, bronze, inbox, tmp_path
):
    append_messages(inbox, LISTEN, [message({"userId": 1, "app": "a", "bitrate": 96})])
    options = [
        "--lake",
        str(tmp_path / "lake"),
        "--archive",
        inbox,
        "--add",
        "app string",
    ]
    main(["evolve", "listen", *options], spark)
    bronze.add_fields(StructType().add("bitrate", "long"))
    append_messages(tmp_path / "expired", LISTEN, [])
    bronze.replay(ArchivedTopics(spark, str(tmp_path / "expired")))
    assert collect_sorted_rows(bronze.read().select("userId", "app", "bitrate")) == [
        (1, "a", None)
    ]


@pytest.mark.parametrize("name", ["userId", "SONG", "msg_offset", "app.version"])
def test_rejects_conflicting_or_invalid_field_name(bronze, name):
    with pytest.raises(ValueError, match=name):
        bronze.add_fields(StructType().add(name, "string"))
    assert bronze.fields() == LISTEN.schema
