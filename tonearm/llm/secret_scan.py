"""Detect secrets in document text using a trigram index.

Each rule's regex is compiled to a Boolean trigram query. The index returns candidate documents,
and the regex runs only on those. Rules with no required trigram run on every document.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    get,
    length,
    sort_array,
    transform,
    when,
)

from tonearm.llm.documents import broadcast_if_small, unique_column_name, text_or_empty
from tonearm.llm.expressions import literal_struct_array, make_struct
from tonearm.llm.spans import mask_spans, find_regex_spans
from tonearm.llm.trigram_index import (
    document_bitmask,
    document_block_id,
    build_index,
    search_index,
    collect_trigrams,
)
from tonearm.llm.trigram_queries import MATCH_ALL, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects a secret as capture group `group` of the Java regex `pattern`.

    The group must end the match and have at least `min_length` characters. The reported span
    covers only that group, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)authorization:\x20*(?:bearer|basic)\x20+([\w+/.=~-]{16,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{3,}+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z\x20]{0,16}PRIVATE KEY-----(?:[^-]++|-(?!----))*+"
        r"-----END [A-Z\x20]{0,16}PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "spans",
) -> DataFrame:
    """Add column `name` with each secret's `kind`, `start` and `end`, sorted by start, then rule.

    `index` is a precomputed `build_index` result for the same documents. If omitted, only the
    posting lists required by the rules are built.

    Spans from different rules may overlap. Null or empty text has no spans, and runtime is roughly
    linear in text length. Rows with a null or duplicate id are scanned independently. Other
    columns are preserved, and empty input returns no rows.
    """
    rule_queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    block_col = unique_column_name(docs, "block")
    candidates_col = unique_column_name(docs, "candidates")
    if rule_queries:
        queries = list(rule_queries.values())
        index = build_index(docs, collect_trigrams(queries)) if index is None else index
        candidates_df = broadcast_if_small(
            search_index(index, queries).toDF(block_col, candidates_col),
            1 + len(queries),
        )
        docs = docs.join(candidates_df, document_block_id() == col(block_col), "left")
    else:
        docs = docs.withColumn(candidates_col, array().cast("array<long>"))
    spans = _apply_rules(rules, list(rule_queries), col(candidates_col))
    return docs.withColumn(name, spans).drop(block_col, candidates_col)


def mask_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace secrets in `text` with `placeholder`. All rows are kept, and null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    scanned_df = find_secrets(docs, rules, name=spans_col)
    return scanned_df.withColumn(
        "text", mask_spans(col("text"), col(spans_col), placeholder)
    ).drop(spans_col)


def _apply_rules(
    rules: Sequence[SecretRule], indexed_rules: Sequence[SecretRule], candidates: Column
) -> Column:
    """Apply unindexed rules to every row, and `indexed_rules` only to their candidate rows."""

    def should_apply(rule: Column) -> Column:
        is_candidate = (
            get(candidates, rule["query"]).bitwiseAND(document_bitmask()) != 0
        )
        return rule["query"].isNull() | is_candidate

    def find_matches(rule: Column) -> Column:
        def get_start(span: Column) -> Column:
            value_start = span["end"] - length(span["value"])
            return when(rule["whole_match"], span["start"]).otherwise(value_start)

        spans = find_regex_spans(text_or_empty(), rule["pattern"], rule["group"])
        order, kind = rule["order"], rule["kind"]
        return transform(
            F.filter(spans, lambda span: length(span["value"]) >= rule["min_length"]),
            lambda span: make_struct(
                start=get_start(span), order=order, end=span["end"], kind=kind
            ),
        )

    query_indices = {rule: i for i, rule in enumerate(indexed_rules)}
    rule_structs = literal_struct_array(
        [
            {**asdict(rule), "order": i, "query": query_indices.get(rule)}
            for i, rule in enumerate(rules)
        ],
        "kind: string, pattern: string, group: int, min_length: int, whole_match: boolean, "
        "order: int, query: int",
    )
    sorted_spans = sort_array(
        flatten(transform(F.filter(rule_structs, should_apply), find_matches))
    )
    return transform(
        sorted_spans,
        lambda s: make_struct(kind=s["kind"], start=s["start"], end=s["end"]),
    )
