"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail a rule, the pages that pass are likely to be low quality too.
However, most hosts have too few documents for a reliable estimate. Each host's failure rate is
therefore shrunk towards a beta prior fitted to all hosts before it is compared with the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from tonearm.llm.documents import document_id, text_or_empty, exclude_documents
from tonearm.llm.expressions import (
    has_adjacent_duplicate,
    let,
    make_struct,
    window_starts,
)
from tonearm.operators.joins import lookup_join
from tonearm.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_RULES = ("too_short", "repetitive")

_NGRAM_SIZE = 3
_POSITION_MASK = (1 << 32) - 1
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (10.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. Word and line ratios are percentages."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_duplicate_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over failure rates, parameterized by `mean` and `strength` (alpha + beta)."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return `doc_id`, the `compute_text_metrics` fields and quality flags for each input row.

    `failed_rules` lists the failed rules, and `base_failed` is true if any is in `BASE_RULES`.
    `domain`, `host_failure_rate` and `host_rejected` come from `evaluate_host_quality`. `kept` is
    true if all rules pass and the host is not rejected. `host_col` holds a hostname or URL.

    Texts are scanned once and never shuffled; a text of n words takes about O(n log n) time. A null
    or empty text has no words and fails as too short. Rows without a host are evaluated on the
    rules alone. Rows with null or duplicate ids are evaluated and counted normally. A value equal
    to a threshold passes. Other columns are ignored. Empty input returns no rows.
    """
    return _apply_quality_rules(docs, thresholds, host_col).drop("content")


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_document_quality`, preserving all columns."""
    rejected = _apply_quality_rules(docs, thresholds, host_col).filter(~col("kept"))
    return exclude_documents(
        docs, rejected.select("doc_id", "content"), _content(host_col)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those duplicating an earlier line.
    `n_repeat_words` counts words covered by a word trigram that occurs more than once in the text.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def extract_domain(url: Column) -> Column:
    """Extract the lowercase host, without `www.`, from a URL or hostname; null if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(trim(regexp_extract(lower(url), pattern, 1)), lit(""))


def evaluate_host_quality(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute `host_failure_rate` and `host_rejected` per domain from (`domain`, `failed`) rows.

    The rate is the posterior mean. A host is rejected if its rate exceeds both `max_failure_rate`
    and the average host's rate, so the better hosts in a low-quality corpus are retained.
    """
    by_domain = doc_results.filter(col("domain").isNotNull()).groupBy("domain")
    counts = by_domain.agg(
        F.count("*").alias("documents"), count_if("failed").alias("failures")
    )
    hosts = materialize(counts, "hosts")
    prior = fit_prior(hosts)
    n_failures = col("failures")
    n_documents = col("documents")
    rate = (n_failures + prior.mean * prior.strength) / (n_documents + prior.strength)
    rejected = F.round(rate, 6) > round(max(max_failure_rate, prior.mean), 6)
    return hosts.select(
        "domain", rate.alias("host_failure_rate"), rejected.alias("host_rejected")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to `failures` out of `documents` using the method of moments.

    Hosts are weighted equally. The lower the overdispersion in their rates, the stronger the prior.
    """
    min_strength, max_strength = _PRIOR_STRENGTHS
    rate = col("failures") / col("documents")
    moments = [avg(rate), var_samp(rate), avg(1 / col("documents"))]
    # Round away floating-point differences caused by the order in which partitions are summed.
    mean, variance, mean_inv_count = hosts.agg(
        *[F.round(moment, 10) for moment in moments]
    ).first()
    if not variance or mean_inv_count == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inv_count) / (
        1 - mean_inv_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _content(host_col: str) -> Column:
    return xxhash64(text_or_empty(), text_or_empty(host_col))


def _apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    metrics = docs.select(
        document_id().alias("doc_id"),
        compute_text_metrics(text_or_empty()).alias("measures"),
        extract_domain(text_or_empty(host_col)).alias("domain"),
        _content(host_col).alias("content"),
    )
    flattened = materialize(metrics, "measures").select(
        "doc_id", "measures.*", "domain", "content"
    )
    evaluated = flattened.withColumn("failed_rules", _failed_rules(thresholds))
    failed = size("failed_rules") > 0
    hosts = evaluate_host_quality(
        evaluated.withColumn("failed", failed), thresholds.max_host_failure_rate
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return lookup_join(evaluated, hosts, ["domain"], "left").withColumns(
        {
            "host_rejected": host_rejected,
            "base_failed": arrays_overlap("failed_rules", lit(list(BASE_RULES))),
            "kept": ~failed & ~host_rejected,
        }
    )


def _failed_rules(thresholds: QualityThresholds) -> Column:
    n_words = col("n_words")
    word_chars = col("word_chars")

    def exceeds(count_col: str, max_percent: int, total: Column) -> Column:
        return 100 * col(count_col) > max_percent * total

    violations = {
        "too_short": n_words < thresholds.min_words,
        "repetitive": exceeds("n_repeat_words", thresholds.max_repeat_percent, n_words),
        "same_lines": exceeds(
            "n_dup_lines", thresholds.max_duplicate_line_percent, col("n_lines")
        ),
        "symbols": exceeds("n_symbols", thresholds.max_symbols_per_100_words, n_words),
        "short_words": word_chars < thresholds.min_mean_word_length * n_words,
        "long_words": word_chars > thresholds.max_mean_word_length * n_words,
    }
    return array_compact(
        array(*[when(failed, name) for name, failed in violations.items()])
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts by hash to find candidates, then by text to verify."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start], *(words[start + i] for i in range(1, _NGRAM_SIZE))]

    def extract_hash(packed: Column) -> Column:
        return packed.bitwiseAND(~_POSITION_MASK)

    def pack_ngram(start: Column) -> Column:
        return extract_hash(xxhash64(*get_ngram(start))).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return make_struct(words=concat_ws(" ", *get_ngram(start)), start=start)

    def find_duplicates(items: Column, key) -> Column:
        return let(
            sort_array(items),
            lambda s: F.filter(s, lambda _, i: has_adjacent_duplicate(s, i, key)),
        )

    candidates = find_duplicates(
        transform(window_starts(words, _NGRAM_SIZE), pack_ngram), extract_hash
    )
    repeats = find_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = transform(
        repeats, lambda r: sequence(r["start"], r["start"] + _NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(positions)))
