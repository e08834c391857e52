import random
import re
from hashlib import sha256

import pytest

from tests.compare import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tonearm.llm.documents import MAX_BROADCAST_BYTES_CONF
from tonearm.llm.queries import secret_spans
from tonearm.llm.secret_scan import BASE_RULES, RULES, find_secrets, mask_secrets
from tonearm.llm.trigram_index import build_index, search_index
from tonearm.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query

# All credentials in this file are fake test data.
EXAMPLES = {
    "assign": ('😀 API_Key" = "', "made-up.1", '"'),
    "access": ("x", "AKIA" + "X" * 16, ""),
    "hex": ("", "0f" * 12, "g"),
    "github": ("", "ghp_" + "x" * 36, ""),
    "gitlab": ("", "glpat-" + "x" * 20, ""),
    "slack": ("", "xoxb-" + "x" * 10, ""),
    "google": ("", "AIza" + "x" * 35, ""),
    "stripe": ("", "sk_live_" + "x" * 24, ""),
    "jwt": ("", "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx", ""),
    "bearer": ("Authorization: Bearer ", "x" * 16, ""),
    "url_password": ("db://someone:", "made-up", "@example.com"),
    "private_key": (
        "",
        "-----BEGIN EC PRIVATE KEY-----\nx-x\n-----END EC PRIVATE KEY-----",
        "\n",
    ),
}
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query(r"AKIA[A-Z0-9]+") == Query(
        True, frozenset({"aki", "kia"})
    )
    assert build_trigram_query(r"ab[cd]e.*xyz").trigrams == {
        "abc",
        "bce",
        "abd",
        "bde",
        "xyz",
    }
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|x",
        "(abc)?",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]]cde",
        "(?iu)secret",
        "ééé",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "b", "ab", "ba", "aB", "[ab]", "[^a]", ".", r"\b", "(?=a)"]
            )
        parts = [generate_pattern(depth - 1) for _ in range(rng.randint(1, 3))]
        quantifier = rng.choice(["", "", "", "?", "{1,3}", "{2}", "{4}", "{0,2}"])
        return f"(?:{rng.choice(['', '', '|']).join(parts)}){quantifier}"

    texts = ["".join(rng.choices("aabbB ", k=rng.randint(1, 9))) for _ in range(300)]
    for pattern in (generate_pattern(2) for _ in range(1000)):
        query = build_trigram_query(pattern)
        for text in filter(re.compile(pattern).search, texts):
            assert matches_query(text, query), (pattern, text)


def test_full_index_search_returns_only_candidates(spark):
    rows = [
        (0, "a TOKEN"),
        (1, "tok"),
        (63, "ken oke tok"),
        (64, "nothing"),
        (-1, "tokens"),
    ]
    candidates = search_index(
        build_index(documents(spark, rows)), [build_trigram_query("token")]
    )
    assert sorted(candidates.collect()) == [(-1, [-(2**63)]), (0, [1 - 2**63])]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_indexed_search_matches_full_scan(spark, settings, broadcast_bytes):
    settings({MAX_BROADCAST_BYTES_CONF: str(broadcast_bytes)})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    fragments = [
        "Token",
        "passwd",
        "apikey",
        "ſecret",
        *"=:\"' \n😀İ",
        "abcdef012345",
        "AKIAXXXXXX",
    ]
    rows = [(n % 250, "".join(rng.choices(fragments, k=30))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "token=made-up"),
        (999, "é secret: made-up " * 10_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_secrets(
        docs, BASE_RULES, None if broadcast_bytes else build_index(docs)
    )
    assert result.columns == docs.columns
    spans = [(row.doc_id, list(map(tuple, row.spans))) for row in result.collect()]
    assert to_sorted_tuples(spans) == to_sorted_tuples(
        (i, reference_spans(text)) for i, text in rows
    )


def test_masks_every_rule_and_merges_overlapping_spans(spark, no_documents):
    cases = {
        "".join(parts): f"{parts[0]}[SECRET]{parts[2]}" for parts in EXAMPLES.values()
    }
    cases |= {None: None, "": "", "token=short": "token=short"}
    cases[f"{'é' * 300} token=x{'a' * 24}x {'b' * 24}!"] = (
        f"{'é' * 300} token=[SECRET] [SECRET]!"
    )
    docs = with_conflicting_columns(documents(spark, list(enumerate(cases))))
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [row.text for row in sorted(masked.collect())] == list(cases.values())
    assert mask_secrets(no_documents, rules=BASE_RULES[2:]).collect() == []


def test_report_matches_full_scan(spark, sample_folder, sample):
    report = secret_spans(spark, sample_folder)
    assert "Python" not in get_final_plan(report)
    expected = []
    for doc_id, text in sample.items():
        spans = reference_spans(text, whole_match=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted(report.collect()) == sorted(expected)


def test_reported_assignment_span_starts_at_key(spark, tmp_path):
    # Each case is (text, counts, base rule spans, spans appended by the extra rules).
    cases = [
        ("token=abcdef", (1, 0, 0), "assign:0:12", ""),
        (
            '😀 API_Key" = "made-up.1" é passwd:made-up',
            (2, 0, 0),
            "assign:2:23,assign:27:41",
            "",
        ),
        (f"secret={'0f' * 12}", (1, 0, 1), "assign:0:31,hex:7:31", ""),
        (f"AKIA{'X' * 11}TOKEN=made-up", (1, 1, 0), "access:0:20,assign:15:28", ""),
        (
            "token=made-up db://me:made-up@host",
            (1, 0, 0),
            "assign:0:13",
            ",url_password:22:29",
        ),
        ("password=short", (0, 0, 0), "", ""),
        ("token=token: made-up", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs = documents(spark, [(n, text) for n, (text, *_) in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(secret_spans(spark, str(tmp_path)).collect()) == [
        (n, *counts, sha256(base_spans.encode()).hexdigest(), base_spans + extra_spans)
        for n, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]
