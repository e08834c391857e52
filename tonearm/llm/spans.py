"""Text spans, represented as arrays of structs with `start` and exclusive `end` in code points."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
)

from tonearm.llm.expressions import let, make_struct, prefix_scan

Excerpt = Callable[[Column, Column], Column]

_CHUNK_SIZE = 256


def find_regex_spans(text: Column, pattern: Column, group: Column) -> Column:
    """Return `start`, `end` and `value` for the leftmost non-overlapping matches of a Java regex.

    Each span covers the entire match, and `value` is the text captured by `group`.

    The pattern must not match the empty string. Spark does not report match offsets, so they are
    computed as a cumulative sum of the match lengths and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def compute_offset_deltas(gaps: Column) -> Column:
            return transform(matches, lambda match, i: length(gaps[i]) + length(match))

        def build_spans(ends: Column) -> Column:
            def build_span(value: Column, i: Column) -> Column:
                return make_struct(
                    start=ends[i] - length(matches[i]), end=ends[i], value=value
                )

            return transform(values, build_span)

        ends = prefix_scan(
            let(split(text, pattern), compute_offset_deltas), operator.add
        )
        values = when(group > 0, regexp_extract_all(text, pattern, group)).otherwise(
            matches
        )
        return when(size(matches) > 0, let(ends, build_spans)).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def with_excerpts(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Return `body(excerpt)`, where `excerpt(start, end)` extracts a substring of `text`.

    A plain substring scans from the start of the text, which is quadratic when there are many
    spans. Splitting the text into chunks once makes each excerpt linear in its own length.
    """

    def evaluate_body(chunks: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            first_chunk = (start / _CHUNK_SIZE).cast("int")
            last_chunk = (end / _CHUNK_SIZE).cast("int")
            joined_chunks = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return substring(joined_chunks, start % _CHUNK_SIZE + 1, end - start)

        return body(excerpt)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0), evaluate_body
    )


def mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span in `text` with `placeholder`, merging overlapping spans."""

    def build_masked_text(
        intervals: Column, max_ends: Column, excerpt: Excerpt
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(excerpt(previous_end, span["start"]), lit(placeholder))
            return when(span["start"] >= previous_end, segment)

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(intervals, build_segment), ""), suffix)

    def mask_intervals(intervals: Column) -> Column:
        return let(
            prefix_scan(intervals["end"], greatest),
            lambda max_ends: with_excerpts(
                text, lambda excerpt: build_masked_text(intervals, max_ends, excerpt)
            ),
        )

    sorted_intervals = sort_array(
        transform(spans, lambda s: make_struct(start=s["start"], end=s["end"]))
    )
    return when(size(spans) > 0, let(sorted_intervals, mask_intervals)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans that have a `kind` field as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
