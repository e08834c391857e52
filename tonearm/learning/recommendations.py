"""Song recommendations based on each user's artist preferences.

A user is modelled as picking an artist by preference and then one of the artist's songs by
popularity. The preference is the user's share of songs per artist, smoothed toward the global
distribution, so new users get popular songs and active users get their favourite artists. A song's
score is the probability that it is picked.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from tonearm.functions.clock import midnight_ms
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.ranking import with_global_row_number, top_per_key
from tonearm.plans.events import filter_not_null
from tonearm.schemas import SONG_KEY
from tonearm.storage.scratch import materialize

# Smoothing strength: the global prior has the weight of this many of the user's own songs.
PRIOR_SONGS = 50.0
_INDEX_CHUNK_SIZE = 10_000


def recommend_songs(listens: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return the `top_k` best unheard songs for each user with a listen before `cutoff`.

    The result is exact over the whole catalogue, although only a few candidates are scored. Within
    one artist, and across all artists that the user has not heard, the score increases with
    popularity. Each such ranking therefore only needs to be read to a depth of `top_k` plus the
    number of songs that the user has heard.
    """
    history = filter_not_null(listens, "userId", *SONG_KEY).filter(
        col("ts") < midnight_ms(cutoff)
    )
    known_songs = materialize(
        history.select("userId", *SONG_KEY).distinct(), "known-songs"
    )
    songs = _rank_songs(known_songs)
    affinities = _compute_artist_affinities(known_songs, songs)
    weight = col("listeners") * (
        col("affinity") + PRIOR_SONGS / max(known_songs.count(), 1)
    )
    users = _compute_user_thresholds(affinities, songs, weight, top_k)

    artist_indices = _explode_top_indices(
        lookup_join(affinities, users.drop("known"), ["userId"]), top_k, "shelf_index"
    )
    global_ranking = {"first": lit(0), "last": lit(None), "affinity": lit(0.0)}
    global_indices = _explode_top_indices(
        users.withColumns(global_ranking), top_k, "chart_index"
    )
    candidates = union_all(
        [
            lookup_join(artist_indices, songs, ["shelf_index"]),
            lookup_join(global_indices, songs, ["chart_index"]),
        ]
    ).filter(weight >= col("bar"))
    unheard_songs = (
        union_all(
            [
                candidates,
                lookup_join(known_songs, songs, SONG_KEY).withColumn(
                    "is_known", lit(True)
                ),
            ]
        )
        .groupBy("userId", "shelf_index")
        .agg(F.max(weight).alias("weight"), count("is_known").alias("times_known"))
        .filter(col("times_known") == 0)
    )
    order_by = [desc("weight"), "shelf_index"]
    top_songs = top_per_key(
        unheard_songs, ["userId"], order_by, top_k, "list_position"
    ).join(users, "userId")
    score = col("weight") / (col("known") + PRIOR_SONGS)
    return lookup_join(top_songs, songs, ["shelf_index"]).select(
        "userId", "list_position", *SONG_KEY, score.alias("score")
    )


def _rank_songs(known_songs: DataFrame) -> DataFrame:
    """Index songs by popularity (`chart_index`) and by artist, then popularity (`shelf_index`)."""
    songs = known_songs.groupBy(*SONG_KEY).agg(count("*").alias("listeners"))
    ranked_songs = with_global_row_number(
        songs, [desc("listeners"), *SONG_KEY], "chart_index"
    )
    return with_global_row_number(
        ranked_songs, ["artist", "chart_index"], "shelf_index"
    )


def _compute_artist_affinities(known_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the `known` song count, `affinity` and `shelf_index` range per user and artist."""
    artists = songs.groupBy("artist").agg(
        F.sum("listeners").alias("artist_listeners"),
        F.min("shelf_index").alias("first"),
        F.max("shelf_index").alias("last"),
    )
    user_artist_counts = known_songs.groupBy("userId", "artist").agg(
        count("*").alias("known")
    )
    affinity = (col("known") / col("artist_listeners")).alias("affinity")
    return materialize(
        lookup_join(user_artist_counts, artists, ["artist"]).select(
            "userId", "known", affinity, "first", "last"
        ),
        "tastes",
    )


def _compute_user_thresholds(
    affinities: DataFrame, songs: DataFrame, weight: Column, top_k: int
) -> DataFrame:
    """Compute each user's `known` song count and a lower bound, `bar`, on their `top_k` weights.

    A user who has heard n songs by an artist has at least one unheard song in its top n + 1.
    """
    boundary_songs = affinities.withColumn("shelf_index", col("first") + col("known"))
    boundary_songs = lookup_join(
        boundary_songs.filter(col("shelf_index") <= col("last")), songs, ["shelf_index"]
    )
    thresholds = top_per_key(
        boundary_songs.select("userId", weight.alias("bar")),
        ["userId"],
        [desc("bar")],
        top_k,
        "place",
    ).filter(col("place") == top_k)
    aggregations = [
        F.sum("known").alias("known"),
        coalesce(F.max("bar"), lit(0.0)).alias("bar"),
    ]
    return materialize(
        union_all([affinities, thresholds]).groupBy("userId").agg(*aggregations),
        "listeners",
    )


def _explode_top_indices(rankings: DataFrame, top_k: int, index_col: str) -> DataFrame:
    """Explode each `first` to `last` range into its first `known + top_k` indices."""
    end = least(col("first") + col("known") + top_k - 1, "last")
    # Explode in chunks to avoid a huge array for a user who has heard most of the catalogue.
    chunk_starts = sequence("first", end, lit(_INDEX_CHUNK_SIZE))
    indices = sequence(index_col, least(col(index_col) + _INDEX_CHUNK_SIZE - 1, end))
    return rankings.withColumn(index_col, explode(chunk_starts)).withColumn(
        index_col, explode(indices)
    )
