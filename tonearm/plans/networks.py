"""Session-based graph analysis: linked accounts, artist transitions and song similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tonearm.operators.graphs import connected_components, page_rank
from tonearm.operators.joins import lookup_join
from tonearm.operators.similarity import find_most_similar
from tonearm.operators.skew import Keys
from tonearm.operators.timelines import Direction, with_neighbour
from tonearm.plans.events import filter_not_null, union_by_source
from tonearm.schemas import SESSION_KEY, SONG_KEY
from tonearm.storage.scratch import materialize


def find_linked_accounts(
    logins: DataFrame, listens: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Group users who share a session ID, directly or transitively, under their minimum user ID.

    Edges connect each user to the session's minimum user ID rather than to every other user.
    """
    events = filter_not_null(
        union_by_source(logins=logins, listens=listens, page_views=page_views), "userId"
    )
    session_users = materialize(
        events.select("sessionId", "userId").distinct(), "session-users"
    )
    shared_sessions = (
        filter_not_null(session_users, "sessionId")
        .groupBy("sessionId")
        .agg(F.min("userId").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(
        session_users, shared_sessions, ["sessionId"]
    ).withColumnRenamed("userId", "source")
    non_root_users = connected_components(edges).toDF("userId", "group_id")
    non_root_counts = non_root_users.groupBy("group_id").agg(
        count("*").alias("followers")
    )
    users = (
        session_users.select("userId")
        .distinct()
        .join(non_root_users, "userId", "left")
        .withColumn("group_id", coalesce("group_id", "userId"))
    )
    return lookup_join(users, non_root_counts, ["group_id"], "left").select(
        "userId", "group_id", (coalesce("followers", lit(0)) + 1).alias("group_size")
    )


def artist_flow_rank(
    listens: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute artist PageRank, treating each change of artist within a session as an edge."""
    play_cols = [*SESSION_KEY, "ts", "artist"]
    plays = filter_not_null(listens, *play_cols).select(*play_cols)
    transitions = materialize(
        with_neighbour(
            plays, Keys.of(plays, *SESSION_KEY), ["ts", "artist"], Direction.BACKWARD
        )
        .groupBy(col("neighbour.artist").alias("source"), col("artist").alias("target"))
        .agg(count_if(col("neighbour.artist") != col("artist")).alias("weight")),
        "artist-steps",
    )
    artists = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranks = page_rank(
        artists, transitions.filter(col("weight") > 0), iterations, damping
    )
    return ranks.select("node", "rank", "in_weight").toDF(
        "artist", "flow_rank", "in_weight"
    )


def similar_songs(
    listens: DataFrame, top_n: int = 5, min_shared_sessions: int = 2
) -> DataFrame:
    """Return the `top_n` most similar songs for each song, ranked by relative session overlap."""
    valid_listens = filter_not_null(listens, *SESSION_KEY, *SONG_KEY)
    return find_most_similar(
        valid_listens, SESSION_KEY, SONG_KEY, top_n, min_shared_sessions
    ).select(
        "item.song",
        "item.artist",
        col("position").alias("list_position"),
        col("partner.song").alias("other_song"),
        col("partner.artist").alias("other_artist"),
        col("shared").alias("shared_sessions"),
        "similarity",
    )
