"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the `documents` and `labels` tables. Each stage consumes the output of
the previous stage. Results are materialized in the shared checkpoint directory, so losing an
executor never causes an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tonearm.llm.documents import read_table
from tonearm.llm.near_duplicates import drop_near_duplicates
from tonearm.llm.packing import pack_documents
from tonearm.llm.quality import drop_low_quality
from tonearm.llm.queries import BYTE_TOKENIZER, training_labels
from tonearm.llm.secret_scan import mask_secrets
from tonearm.llm.toxicity import drop_toxic, train_toxicity
from tonearm.session import build_session
from tonearm.storage.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags.

    Null and empty texts are kept. Nothing is dropped unless the labels contain both classes.
    """
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host.

    Null and empty texts count as too short. Documents without a source skip the host check.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each group.

    Duplicate rows are reduced to one. Texts without words are not grouped.
    """
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped; null texts stay null."""
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 2,048-token sequences.

    Every row yields at least one chunk. `assemble_sequences` concatenates them into padded rows.
    """
    return pack_documents(docs, BYTE_TOKENIZER).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Every stage accepts an empty table."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
