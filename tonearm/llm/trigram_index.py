"""Inverted index from trigrams to documents.

Each row is (`trigram`, `block`, `members`), where bit `i` of `members` is set if the document with
id `64 * block + i` contains the trigram. Splitting posting lists into bitmaps of 64 ids keeps
common trigrams from becoming hot keys and lets lists be intersected 64 bits at a time.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    contains,
    exists,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
)

from tonearm.llm.documents import document_id, text_or_empty
from tonearm.llm.expressions import literal_struct_array, let, power_of_two
from tonearm.llm.trigram_queries import Query


def _doc_id_or_default() -> Column:
    # Rows with the same id share their postings, which can only add false positives.
    return coalesce(document_id(), lit(-1))


def document_block_id() -> Column:
    return shiftright(_doc_id_or_default(), 6)


def document_bitmask() -> Column:
    return power_of_two(_doc_id_or_default().bitwiseAND(63), "long")


def build_index(
    docs_df: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists over the lowercased text for `trigrams` (default: all ASCII trigrams).

    Persist the full index to evaluate later rules without scanning every document for each rule.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return array_distinct(
                regexp_extract_all(text, lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        return F.filter(
            _trigram_array_literal(trigrams), lambda trigram: contains(text, trigram)
        )

    postings_df = docs_df.select(
        document_block_id().alias("block"),
        document_bitmask().alias("bit"),
        explode(let(lower(text_or_empty()), extract_trigrams)).alias("trigram"),
    )
    return postings_df.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))


def search_index(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` with a match and its `candidates`: one document bitmap per query."""
    trigrams = sorted(collect_trigrams(queries))
    trigram_positions = {
        trigram: position for position, trigram in enumerate(trigrams, 1)
    }

    def to_bitmap_sql(part: Query | str) -> str:
        if isinstance(part, str):
            return f"bit_or(if(number = {trigram_positions[part]}, members, 0))"
        return f"({(' & ' if part.needs_all else ' | ').join(sorted(map(to_bitmap_sql, part.parts)))})"

    postings_df = index_df.withColumn(
        "number", array_position(_trigram_array_literal(trigrams), col("trigram"))
    )
    query_bitmaps = expr(f"array({', '.join(map(to_bitmap_sql, queries))})")
    blocks_df = (
        postings_df.filter("number > 0")
        .groupBy("block")
        .agg(query_bitmaps.alias("candidates"))
    )
    return blocks_df.filter(exists("candidates", lambda bitmap: bitmap != 0))


def _trigram_array_literal(trigrams: Collection[str]) -> Column:
    records = [{"trigram": trigram} for trigram in sorted(trigrams)]
    return literal_struct_array(records, "trigram: string")["trigram"]


def collect_trigrams(queries: Sequence[Query]) -> set[str]:
    return set().union(*(query.trigrams for query in queries))
