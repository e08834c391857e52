"""Map the song spellings reported by clients to a canonical catalogue."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, trim

from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import most_frequent
from tonearm.plans.events import filter_not_null
from tonearm.schemas import SONG_KEY


def build_canonical_song_map(listens: DataFrame) -> DataFrame:
    """Map each spelling of a song to its most played variant, with variant and total play counts.

    Spellings match if they differ only in case, leading or trailing spaces, or Unicode form.
    Matching is accent-sensitive. The marts use exact matching, so this shows how many plays they
    attribute to non-canonical variants.
    """

    @arrow_udf("string")
    def normalize_text(texts: pa.Array) -> pa.Array:
        nfc_texts = [unicodedata.normalize("NFC", text) for text in texts.to_pylist()]
        return pc.utf8_lower(pa.array(nfc_texts, pa.string()))

    normalized_cols = {f"_{name}": normalize_text(trim(name)) for name in SONG_KEY}
    spellings = (
        filter_not_null(listens, "userId", *SONG_KEY)
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
        .withColumns({**normalized_cols, "spelling": struct(*SONG_KEY)})
    )
    canonical_songs = spellings.groupBy(*normalized_cols).agg(
        most_frequent("spelling", "plays").alias("canonical"),
        F.sum("plays").alias("canonical_plays"),
    )
    return lookup_join(spellings, canonical_songs, list(normalized_cols)).select(
        *SONG_KEY,
        "plays",
        *[col("canonical")[name].alias(f"canonical_{name}") for name in SONG_KEY],
        "canonical_plays",
    )
