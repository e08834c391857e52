"""Entry points for the corpus operators, each of the form `query(spark, data_folder) -> DataFrame`.

The folder contains the `documents` table and, for toxicity, the `labels` table. Queries return
compact reports that summarize texts, token ids and spans as counts and digests.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
)

from tonearm.llm import (
    bpe,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
)
from tonearm.llm.documents import select_id_and_text, read_table
from tonearm.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tonearm.llm.spans import format_spans
from tonearm.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 40


def packed_pieces(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    chunks = packing.tokenize_and_chunk(read_table(spark, data_folder), BYTE_TOKENIZER)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def secret_spans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the secrets in each document. An assignment's span covers both key and value."""
    base_rules = secret_scan.BASE_RULES
    rules = [
        replace(rule, whole_match=rule in base_rules) for rule in secret_scan.RULES
    ]
    detections = secret_scan.find_secrets(
        select_id_and_text(read_table(spark, data_folder)), rules
    )
    return _build_span_report(detections, [rule.kind for rule in base_rules])


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_folder)
    model = toxicity.train_toxicity(docs, training_labels(spark, data_folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        to_json("sentences").alias("offending_sentences"),
    )


def balanced_shards(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    sharded = sharding.shard_documents(
        select_id_and_text(read_table(spark, data_folder)), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read_table(spark, data_folder), BYTE_TOKENIZER, decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report each document's text metrics and whether it and its host pass the quality rules."""
    return quality.evaluate_document_quality(read_table(spark, data_folder)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
        *("domain", "host_failure_rate", "host_rejected"),
    )


def personal_data_spans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    detections = pii.find_pii(select_id_and_text(read_table(spark, data_folder)))
    return _build_span_report(
        detections, [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    )


def token_file_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    output_folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_folder), output_folder, WORD_TOKENIZER
    )
    reloaded = token_files.read_token_files(spark, output_folder)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    return group_near_duplicates(
        read_table(spark, data_folder), SimilarityConfig(words=3, similarity=0.85)
    )


def training_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the training split of the labels. One third is held out for evaluation."""
    return read_table(spark, data_folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
