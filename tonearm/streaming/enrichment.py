"""Enrich streaming listens with historical user and song data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, unix_millis

from tonearm.operators.joins import lookup_join
from tonearm.operators.pruning import split_by_batch_keys
from tonearm.plans.events import filter_not_null
from tonearm.schemas import LISTEN, MESSAGE_KEY, SONG_KEY
from tonearm.sources.tables import Bronze
from tonearm.sources.topics import Topics, decode
from tonearm.storage.appends import KeyedFolder
from tonearm.storage.files import join
from tonearm.storage.scratch import cached, materialize
from tonearm.streaming.group import StreamGroup

_PLAY_KEY = ("userId", *SONG_KEY)
# Above this many users, a batch would read most Parquet pages of the history even with pushdown.
_MAX_PUSHDOWN_USERS = 20_000

# Historical lookup tables, keyed by their join columns.
_History = Mapping[tuple[str, ...], DataFrame]


def enrich_listens(
    streams: StreamGroup, bronze: Bronze, topics: Topics, folder: str
) -> KeyedFolder:
    """Append listens that have a user ID, adding `known_user`, `known_song` and `earlier_plays`.

    The history is aggregated and materialized once at startup. A direct stream-static join would
    reshuffle it for every batch, so it is first pruned to the batch's join keys. Plays are sorted
    by user so that the scan can skip the Parquet pages of other users.
    """
    history = _summarise_history(bronze)
    events = decode(
        topics.stream(LISTEN), LISTEN, _PLAY_KEY, keep=[*MESSAGE_KEY, "arrived_at"]
    )
    listens = filter_not_null(events, "userId").select(
        *MESSAGE_KEY, unix_millis("arrived_at").alias("arrived_ms"), *_PLAY_KEY
    )
    schema = _enrich_listens(listens, history).schema
    table = KeyedFolder(
        bronze.spark, join(folder, "table"), schema, MESSAGE_KEY, "arrived_ms"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            batch_size = batch_df.count()
            lookups = {
                **history,
                _PLAY_KEY: _prune_to_batch_users(history[_PLAY_KEY], batch_df),
            }
            pruned_lookups = {
                keys: split_by_batch_keys(lookup_df, batch_df, keys, batch_size).near
                for keys, lookup_df in lookups.items()
            }
            table.insert_unseen(_enrich_listens(batch_df, pruned_lookups))

    streams.for_each_batch("enriched_listens", listens, process_batch)
    return table


def _prune_to_batch_users(plays: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prune plays to the batch's users with predicate pushdown. May return a superset."""
    user_ids = batch_df.select("userId").distinct().take(_MAX_PUSHDOWN_USERS + 1)
    if not 0 < len(user_ids) <= _MAX_PUSHDOWN_USERS:
        return plays
    return plays.filter(
        f"userId IN ({', '.join(f'{user_id}L' for (user_id,) in user_ids)})"
    )


def _summarise_history(bronze: Bronze) -> _History:
    plays = filter_not_null(bronze.listens, "userId").groupBy(*_PLAY_KEY)
    plays = plays.agg(count("*").alias("earlier_plays")).orderBy("userId")
    plays = materialize(plays, "history-plays")
    songs = plays.groupBy(*SONG_KEY).agg(lit(True).alias("known_song"))
    users = (
        filter_not_null(bronze.logins, "userId")
        .groupBy("userId")
        .agg(lit(True).alias("known_user"))
    )
    return {
        ("userId",): materialize(users, "history-users"),
        SONG_KEY: materialize(songs, "history-songs"),
        _PLAY_KEY: plays,
    }


def _enrich_listens(listens: DataFrame, history: _History) -> DataFrame:
    for keys, lookup_df in history.items():
        listens = lookup_join(listens, lookup_df, keys, "left")
    return listens.fillna(
        {"known_user": False, "known_song": False, "earlier_plays": 0}
    )
