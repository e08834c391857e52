import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_words,
    to_sorted_tuples,
    generate_text,
)
from tonearm.llm import near_duplicates
from tonearm.llm.documents import MAX_BROADCAST_BYTES_CONF
from tonearm.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tonearm.llm.queries import near_duplicate_groups


def brute_force_groups(
    texts: dict[int, str], shingle_size: int, similarity: str
) -> list[tuple]:
    shingles, threshold = {}, Fraction(similarity)
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if (
            shingles[a]
            and len(shingles[a]) * threshold.denominator
            >= len(shingles[b]) * threshold.numerator
        ):
            overlap = len(shingles[a] & shingles[b])
            if group_ids[a] != group_ids[b] and overlap >= threshold * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                low, high = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: low if g == high else g for doc_id, g in group_ids.items()
                }
    return sorted((i, len(shingles[i]), group_ids[i], group_ids[i] == i) for i in texts)


def test_sample_groups_match_brute_force(spark, sample_folder, sample):
    actual = sorted(near_duplicate_groups(spark, sample_folder).collect())
    assert actual == brute_force_groups(sample, 3, "0.85")


def test_clusters_chains_and_shared_passages_match_brute_force(spark, settings):
    settings(
        {MAX_BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng = random.Random(0)
    words = generate_text(3, 900).split()
    sparse_cluster = [
        mutate_words(generate_text(1, 150), rng.randint(0, 12), n) for n in range(300)
    ]
    variants = [mutate_words(text, 2, 7) for text in sparse_cluster[::5]]
    chain = [" ".join(words[start : start + 200]) for start in range(0, 600, 15)]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(100 + n, n % 30)}" for n in range(200)
    ]
    boundary_cases = [
        generate_text(4, 19),
        generate_text(4, 22),
        generate_text(5, 18),
        generate_text(5, 21),
    ]
    boundary_cases += ["a b", "A\tb", "a b c", ""]
    texts = sparse_cluster + variants + chain + shared_prefix_texts + boundary_cases
    texts_by_id = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    groups_df = group_near_duplicates(
        documents(spark, list(texts_by_id.items())), SimilarityConfig(3, 0.85)
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts_by_id, 3, "0.85")


def test_dense_cluster_skips_pairwise_screening(spark, monkeypatch):
    row_counts = []
    original_screen = near_duplicates._screen

    def screen_spy(df, config):
        row_counts.append(df.count())
        return original_screen(df, config)

    monkeypatch.setattr(near_duplicates, "_screen", screen_spy)
    text = concat_ws(" ", lit(generate_text(1, 100)), col("id")).alias("text")
    docs = spark.range(3000).select(col("id").alias("doc_id"), text)
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert row_counts == [0]


def test_groups_edge_case_rows(odd):
    actual = group_near_duplicates(odd).collect()
    assert to_sorted_tuples(
        row for row in actual if row.doc_id in (None, *range(9))
    ) == to_sorted_tuples(
        [
            *[(n, 0, n, True) for n in (1, 2, 3, None)],
            *[(4, 1, 4, True), (5, 1, 4, False)],
            *[(6, 76, 6, True), (6, 76, 6, True), (7, 76, 6, False)],
            *[
                (8, 66, 8, True),
                (None, 66, 8, False),
                (8, 86, 8, True),
                (None, 56, None, True),
            ],
        ]
    )


def test_deduplicates_edge_case_rows(odd):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected = set(EDGE_CASE_ROWS) - {
        (5, "ONE"),
        (7, generate_text(6, 80)),
        (None, generate_text(8, 70)),
    }
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(no_documents):
    assert group_near_duplicates(no_documents).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="could miss"):
        SimilarityConfig(similarity=0.2, sketch_size=16)
