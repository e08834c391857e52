import re

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.compare import get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, mutate_words, generate_text
from tonearm.llm.syncmers import Syncmers, aligned_anchors, fingerprint_documents


def reference_positions(text: str, k: int, s: int) -> list[int]:
    def spark_hash(smer: list[str]) -> int:
        seed = 42
        for word in smer:
            seed = xxh64_intdigest(word.encode(), seed)
        return seed - (seed >> 63 << 64)

    words = [""] * (k - 1) + text.lower().split() + [""] * (k - 1)
    positions = []
    for start in range(len(words) - k + 1):
        smer_hashes = [
            spark_hash(words[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(start - k + 1)
    return positions


@pytest.mark.parametrize("k, s", [(10, 2), (4, 3)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    texts = [generate_text(1, 500), "one", "same " * 40]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    for row in fingerprint_documents(docs, syncmers=Syncmers(k, s)).collect():
        positions = [anchor.position for anchor in row.anchors]
        assert positions == reference_positions(row.text, k, s)
        assert all(curr - prev <= k - s for prev, curr in zip(positions, positions[1:]))


def test_detects_shared_passage_at_any_offset(spark):
    text = generate_text(1, 400)
    passage = generate_text(2, 60)
    pairs = [
        (text, text.upper().replace(" ", " \n")),
        (text, mutate_words(text, 2, 0)),
        (text, " ".join(text.split()[:200] + generate_text(3, 200).split())),
        (text, generate_text(4, 400)),
        (None, " "),
        (text, None),
        (
            f"{generate_text(5, 100)} {passage} {generate_text(6, 9)}",
            f"{generate_text(7, 130)} {passage}",
        ),
    ]
    docs = spark.createDataFrame(
        [(n, *p) for n, p in enumerate(pairs)], ["n", "text", "other"]
    )
    matches = aligned_anchors(col("anchors"), col("other_anchors"))
    result = fingerprint_documents(docs, ["other"]).select(
        "n", "other_likeness", matches.alias("m")
    )
    assert not re.search("Python|Exchange", get_final_plan(result))
    same, near_duplicate, half_overlap, unrelated, blank, missing, shifted = sorted(
        result.collect()
    )
    assert [row[1] for row in (same, unrelated, blank, missing)] == [1, 0, 1, 0]
    assert 0.4 < half_overlap[1] < 0.6 and 0.85 < near_duplicate[1] < 1
    assert {match.shift for match in shifted.m} == {30}
    assert all(100 <= match.position <= 150 for match in shifted.m)


def test_edge_case_rows_have_anchors_unless_blank(odd, no_documents):
    rows = fingerprint_documents(odd).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(bool(row.anchors) == bool((row.text or "").strip()) for row in rows)
    fingerprints = {
        ((row.text or "").strip().lower(), tuple(row.anchors)) for row in rows
    }
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({f for _, f in fingerprints})
    )
    assert fingerprint_documents(no_documents).collect() == []
