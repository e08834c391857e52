"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Output and intermediate column names, added to input tables to test for name collisions.
CONFLICTING_COLUMNS = (
    "spans score size shard slot kept ids start length key range node domain content anchors toxic "
    "text_hash _id _hash _key _range _block _candidates _spans _content _piece a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no shingles."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu é ñu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        + ("." if n % 12 == 11 else "")
        for n in range(num_words)
    )


def mutate_words(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = rng.choice(["red", "green", "blue"])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (7, generate_text(6, 80)),
    (8, generate_text(8, 70)),
    (8, generate_text(9, 90)),
    (None, generate_text(10, 60)),
    (None, generate_text(8, 70)),
    (None, None),
    (-(2**63), "😀 漢字かな é   x\r\n\x00 it's <|endoftext|>\n\n<|endoftext|> "),
    (2**63 - 1, generate_text(11, 30_000)),
    (12, "z" * 20_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (id, text) or (id, text, source) tuples."""
    ids, texts, sources = ([(*row, None)[n] for row in rows] for n in range(3))
    char_counts = [None if text is None else len(text) for text in texts]
    table = pa.table(
        [ids, texts, [None] * len(rows), sources, char_counts], schema=SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
