"""Document fingerprinting with closed syncmers.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences" (2021), using words instead of letters. A k-mer (`k` consecutive words) is an
anchor if its first or last s-mer has the minimum hash. Selection depends only on the k-mer itself,
so a passage has the same anchors in every text, and any `2k - s - 1` words contain at least one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tonearm.llm.documents import text_or_empty
from tonearm.llm.expressions import (
    has_adjacent_duplicate,
    let,
    make_struct,
    window_starts,
)

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
_HASH_BITS = 48


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection parameters. The expected anchor density is about `2 / (k - s + 1)`."""

    k: int = 10
    s: int = 2

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("Syncmers need 0 < s < k")

    def anchors(self, text: Column) -> Column:
        """Return each anchor's `hash` and word `position`, in order, ignoring case and whitespace.

        The text is padded with empty words so that every word is covered by an anchor, even in
        very short texts. An anchor that starts in the padding has a negative position.
        """
        n_smers = self.k - self.s + 1
        padding = array_repeat(lit(""), self.k - 1)

        def hash_smers(words: Column) -> Column:
            return transform(
                window_starts(words, self.s),
                lambda start: xxhash64(
                    words[start], *(words[start + i] for i in range(1, self.s))
                ),
            )

        def select_anchors(hashes: Column) -> Column:
            # Index elements individually, because `slice` copies the whole array on every call.
            def is_closed(start: Column) -> Column:
                boundary_min = least(hashes[start], hashes[start + (n_smers - 1)])
                interior = [hashes[start + i] for i in range(1, n_smers - 1)] or [
                    boundary_min
                ]
                return boundary_min <= (
                    least(*interior) if len(interior) > 1 else interior[0]
                )

            def build_anchor(start: Column) -> Column:
                covering_offsets = sorted({*range(0, n_smers, self.s), n_smers - 1})
                kmer_hash = xxhash64(*[hashes[start + i] for i in covering_offsets])
                truncated_hash = shiftrightunsigned(kmer_hash, 64 - _HASH_BITS)
                return make_struct(hash=truncated_hash, position=start - (self.k - 1))

            return transform(
                F.filter(window_starts(hashes, n_smers), is_closed), build_anchor
            )

        def extract_anchors(words: Column) -> Column:
            selected = let(
                let(concat(padding, words, padding), hash_smers), select_anchors
            )
            return when(size(words) > 0, selected).otherwise(array())

        return let(
            regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), extract_anchors
        )


def fingerprint_documents(
    docs: DataFrame, compare_cols: Sequence[str] = (), syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add an `anchors` column for `text` and compare it with the anchors of other text columns.

    Each NAME in `compare_cols` adds `NAME_anchors` and `NAME_likeness`. Runs in a single scan with
    no shuffle, in time roughly linear in text length. Rows are processed independently regardless
    of id, and identical texts have identical anchors. Text that is null or has no words has no
    anchors. If several s-mers tie for the minimum hash, one at either end of the k-mer is enough.
    Other columns are preserved, and empty input returns no rows.
    """
    source_cols = {
        "anchors": "text",
        **{f"{name}_anchors": name for name in compare_cols},
    }
    anchors = {
        name: syncmers.anchors(text_or_empty(text_col))
        for name, text_col in source_cols.items()
    }
    similarities = {
        f"{name}_likeness": fingerprint_similarity(
            col("anchors"), col(f"{name}_anchors")
        )
        for name in compare_cols
    }
    return docs.withColumns(anchors).withColumns(similarities)


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` entries, with hashes in hex."""
    formatted = transform(
        anchors, lambda a: concat_ws(":", a["position"], F.hex(a["hash"]))
    )
    return array_join(formatted, ",")


def aligned_anchors(left: Column, right: Column) -> Column:
    """Return each aligned anchor's `shift` from `left` to `right` and its `position` in `left`.

    A shared anchor is aligned if its shift is zero or equals that of another shared anchor, as
    happens when a passage is copied. Only the first occurrence of a repeated anchor is used.
    """
    return let(_first_occurrences(left, right), _align_occurrences)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of both texts' distinct anchors that align, or 1 if both are empty."""

    def compute_aligned_fraction(firsts: Column) -> Column:
        return coalesce(
            try_divide(2 * size(_align_occurrences(firsts)), size(firsts)), lit(1.0)
        )

    return let(_first_occurrences(left, right), compute_aligned_fraction)


def _first_occurrences(left: Column, right: Column) -> Column:
    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda a: make_struct(
                hash=a["hash"], side=lit(side), position=a["position"]
            ),
        )

    def deduplicate(merged: Column) -> Column:
        def is_first(anchor: Column, i: Column) -> Column:
            previous = get(merged, i - 1)
            return (
                (i == 0)
                | (previous["hash"] != anchor["hash"])
                | (previous["side"] != anchor["side"])
            )

        return F.filter(merged, is_first)

    return let(
        sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))), deduplicate
    )


def _align_occurrences(firsts: Column) -> Column:
    def pair_with_next(anchor: Column, i: Column) -> Column:
        next_anchor = get(firsts, i + 1)
        position = anchor["position"]
        pair = make_struct(shift=next_anchor["position"] - position, position=position)
        return when(next_anchor["hash"] == anchor["hash"], pair)

    def filter_aligned(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, i: (pair["shift"] == 0)
            | has_adjacent_duplicate(pairs, i, lambda p: p["shift"]),
        )

    matched_pairs = F.filter(
        transform(firsts, pair_with_next), lambda pair: pair.isNotNull()
    )
    return let(sort_array(matched_pairs), filter_aligned)
