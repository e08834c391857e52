import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tonearm.llm.documents import read_table
from tonearm.llm.queries import toxicity_scores
from tonearm.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

# Synthetic placeholders for insults.
TOXIC_WORDS = ["grumbo", "wretchly", "wretchling", "wretchers"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {'' if n % 4 else rng.choice(TOXIC_WORDS)} {generate_text(-n - 1000, 30)}",
        )
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(1, 0), (2, 1), (6, 0), (6, 0), (8, None), (None, 1), (9999, 1)]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_learns_toxic_sentences_from_document_labels(spark, model):
    sentences = ["You “GRUMBO”!", "Très wretchesque, İ 😀"]
    text = f"{generate_text(1, 24_000)} {sentences[0]} {generate_text(2, 24)}\n{sentences[1]}"
    docs = documents(spark, [(1, text), (2, generate_text(1, 24_000)), (3, None)])
    toxic, clean, blank = sorted(score_toxicity(docs, model).collect())
    assert [text[span.start : span.end] for span in toxic.sentences] == sentences
    assert toxic.score > 0.95 and 0 < clean.score == blank.score < 0.1
    assert clean.sentences == blank.sentences == []


def test_drop_toxic_keeps_non_toxic_edge_case_rows(spark, model, no_documents):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, "grumbo"), (None, "grumbo")])
    )
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert to_sorted_tuples(row[:2] for row in filtered.collect()) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(no_documents, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(200)]])
def test_predicts_non_toxic_when_labels_are_empty_or_single_class(spark, labels):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(200)])
    fallback_model = train_toxicity(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        TrainingConfig(max_documents=150),
    )
    (score,) = {row.score for row in score_toxicity(docs, fallback_model).collect()}
    assert 0 < score < THRESHOLD


def test_recall_and_precision_on_held_out_documents(spark, folders):
    labels = read_table(spark, folders["large"], "labels")
    scored = (
        toxicity_scores(spark, folders["large"])
        .join(labels, "doc_id")
        .filter("held_out")
    )
    outcomes = [(row.toxic, row.predicted) for row in scored.collect()]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.9
    )
