import random
import re
from hashlib import sha256

from tests.compare import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tonearm.llm.pii import BASE_RECOGNIZERS, find_pii, mask_pii
from tonearm.llm.queries import personal_data_spans


def parse_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(parse_digits(value)))
    )
    return 16 <= len(parse_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(parse_digits(value)) <= 15,
    ),
]


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts) -> list[list]:
    pii_df = find_pii(documents(spark, list(enumerate(texts))))
    return [row.spans for row in sorted(pii_df.collect())]


def test_optimized_patterns_match_reference(spark, no_documents):
    # All addresses and numbers in this file are synthetic or are published examples.
    rng = random.Random(0)
    fragments = [*"@..+ -_(😀\n", "a@b.c", "1.2", "255.0", "256", "0" * 12]
    fragments += ["4111 1111", "11111111", "+49"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(1500)
    ] + EDGE_CASE_ROWS[:-1]
    docs = with_conflicting_columns(documents(spark, rows))
    pii_df = find_pii(docs, BASE_RECOGNIZERS)
    assert pii_df.columns == docs.columns
    spans = [(row.doc_id, [span[:3] for span in row.spans]) for row in pii_df.collect()]
    assert to_sorted_tuples(spans) == to_sorted_tuples(
        (i, reference_spans(text)) for i, text in rows
    )
    assert len({span[0] for _, doc_spans in spans for span in doc_spans}) == 4
    assert find_pii(no_documents).collect() == []


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "my Visa is 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.6)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32 BIC": [("iban", 0.9)],
        "GB83 WEST 1234 5698 7654 32": [],
        "amex 3782 822463 10005": [("short_card", 0.7)],
        "3782 822463 10005": [],
        f"amex{' ' * 50}3782 822463 10005": [],
        "(202) 555-0143, my phone": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "SSN 123-45-6789": [("ssn", 0.85)],
        "serial 123-45-6789": [],
        "routing 123456780": [("routing_number", 0.55)],
        "routing 123456789": [],
        "IMEI 490154203237518": [("imei", 0.55)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_long_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "x" * 300_000 + "@",
        "1" * 300_000,
        "a@" + "b." * 100_000,
        "é a@b.c " * 10_000,
    ]
    assert list(map(len, collect_pii_spans(spark, texts))) == [0, 0, 1, 10_000]


def test_masking_preserves_non_pii_text(spark):
    docs = documents(
        spark, [(1, "😀 to a@example.com, 192.0.2.1!"), (2, None), (3, "no one")]
    )
    masked = [row.text for row in sorted(mask_pii(docs, "_").collect())]
    assert masked == ["😀 to _, _!", None, "no one"]


def test_pii_report_matches_reference(spark, sample_folder, sample):
    report_df = personal_data_spans(spark, sample_folder)
    assert not re.search("Python|Exchange", get_final_plan(report_df))
    expected = []
    for doc_id, text in sample.items():
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(report_df.collect()) == sorted(expected)
