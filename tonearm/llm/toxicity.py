"""Toxicity classification with sentence-level scores, trained on document-level labels.

A document is toxic if any of its sentences is. A logistic model scores each sentence from its word
and stem features, and the scores are combined with noisy-OR. A single insult in a long text is
therefore not averaged out, and toxic sentences can be identified without sentence-level labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, xxhash64

from tonearm.llm import noisy_or
from tonearm.llm.documents import (
    document_id,
    select_id_and_text,
    broadcast_if_small,
    text_hash,
    text_or_empty,
)
from tonearm.llm.sentences import Sentences
from tonearm.llm.workers import block_slices, map_blocks, prepare_workers
from tonearm.storage.scratch import materialize

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5

_SCORE_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Up to `max_documents` labelled ids are sampled by hash. Spark counts their features and selects
    the `max_cues` most discriminative ones. Only occurrences of those features are collected to the
    driver for fitting, where `penalty` regularizes the weights. Toxic documents are the minority
    class, so each is weighted by `toxic_weight`.
    """

    max_documents: int = 30_000
    max_cues: int = 4096
    penalty: float = 2.0
    toxic_weight: float = 4.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: sorted word and stem feature hashes, their weights, and the base hazard."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity `score` and its flagged `sentences`."""
        sentences = Sentences(texts)
        sentence_indices, feature_indices = sentences.holding(self.cues)
        hazards = noisy_or.hazard(
            np.bincount(sentence_indices, self.weights[feature_indices], len(sentences))
        )
        doc_scores = noisy_or.hazard_to_probability(
            self.leak + np.bincount(sentences.text_of, hazards, len(texts))
        )
        sentence_scores = noisy_or.hazard_to_probability(hazards)
        flagged = np.flatnonzero(sentence_scores >= SENTENCE_THRESHOLD)
        span_fields = [*sentences.locate(flagged), sentence_scores[flagged]]
        offsets = np.searchsorted(sentences.text_of[flagged], np.arange(len(texts) + 1))
        spans = pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            pa.StructArray.from_arrays(span_fields, ["start", "end", "score"]),
        )
        return pa.StructArray.from_arrays([doc_scores, spans], ["score", "sentences"])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in `docs` using `labels` (`doc_id`, and `toxic` as 0 or 1).

    Null labels and labels with no matching document are ignored. If an id has several labels, the
    maximum is used. Rows are deduplicated by id and text. Unless both classes are present, the
    model has no features and gives every text the same score, which is below the threshold.
    """
    examples = materialize(
        _build_training_examples(docs, labels, config.max_documents), "examples"
    )
    vocabulary = _select_features(examples, config.max_cues)
    bags = _build_feature_bags(examples, vocabulary)
    weights, leak = noisy_or.fit(
        bags, len(vocabulary), config.penalty, config.toxic_weight
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the flagged `sentences` for each row of `docs`.

    Each sentence has `start` and `end` offsets in code points and its own `score`. Scoring uses
    only the text, without truncation, in a single scan with no shuffle. Null or empty text, and
    text of any length with no model features, gets the base rate. Rows with a null or duplicate id
    are scored normally. Other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select(
        document_id().alias("doc_id"), _build_score_column(docs, model).alias("judged")
    )
    return scored_df.select("doc_id", "judged.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return docs.filter(_build_score_column(docs, model)["score"] < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf(_SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[block]) for block in block_slices(texts)]
        )

    prepare_workers(docs.sparkSession)
    return score_texts(text_or_empty())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.select(
        document_id().alias("doc_id"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    matched_df = valid_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    examples = texts_df.join(broadcast_if_small(sampled_df, 2), "doc_id").withColumn(
        "text_hash", text_hash()
    )
    return examples.dropDuplicates(["doc_id", "text_hash"])


def _count_features(block: pa.RecordBatch) -> pa.RecordBatch:
    sentences = Sentences(block["text"])
    sentence_indices, hashes = map(np.concatenate, zip(*sentences.features()))
    encoded = pa.array(hashes).dictionary_encode()
    pair_keys = (
        encoded.indices.to_numpy().astype(np.int64) * len(block)
        + sentences.text_of[sentence_indices]
    )
    feature_indices, doc_indices = np.divmod(
        pc.unique(pair_keys).to_numpy(), len(block)
    )
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
    toxic_counts = np.bincount(
        feature_indices[is_toxic], minlength=len(encoded.dictionary)
    )
    clean_counts = np.bincount(feature_indices) - toxic_counts
    return pa.record_batch(
        {"feature": encoded.dictionary, "toxic": toxic_counts, "clean": clean_counts}
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features found in multiple toxic documents, with lift >= 2 over clean ones."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.int64)
    counts_df = map_blocks(
        examples, _count_features, "feature long, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    toxic_count = col("toxic")
    lift = (toxic_count / class_counts[True]) / (
        (col("clean") + 1) / (class_counts[False] + 1)
    )
    candidates_df = counts_df.filter((toxic_count > 1) & (lift >= 2))
    top_features_df = candidates_df.orderBy(
        (toxic_count * log(lift)).desc(), "feature"
    ).limit(max_features)
    return np.sort(top_features_df.select("feature").toArrow()["feature"].to_numpy())


def _build_feature_bags(examples: DataFrame, vocabulary: np.ndarray) -> noisy_or.Bags:
    def find_occurrences(block: pa.RecordBatch) -> pa.RecordBatch:
        sentences = Sentences(block["text"])
        sentence_indices, feature_indices = sentences.holding(vocabulary)
        offsets = np.searchsorted(
            sentences.text_of[sentence_indices], np.arange(len(block) + 1)
        )
        occurrences = pa.StructArray.from_arrays(
            [
                np.diff(sentence_indices, prepend=-1) > 0,
                feature_indices.astype(np.int32),
            ],
            ["opens", "cue"],
        )
        occurrence_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), occurrences
        )
        return block.select(["doc_id", "text_hash", "toxic"]).append_column(
            "found", occurrence_lists
        )

    occurrences_type = "array<struct<opens: boolean, cue: int>>"
    schema = f"doc_id long, text_hash long, toxic boolean, found {occurrences_type}"
    table = map_blocks(examples, find_occurrences, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    occurrences = table["found"].combine_chunks()
    is_new_sentence, feature_indices = (
        field.to_numpy(zero_copy_only=False)
        for field in occurrences.flatten().flatten()
    )
    bag_indices = np.repeat(np.arange(len(occurrences)), occurrences.value_lengths())[
        is_new_sentence
    ]
    return noisy_or.Bags(
        np.cumsum(is_new_sentence) - 1,
        feature_indices,
        bag_indices,
        table["toxic"].to_numpy(),
    )
