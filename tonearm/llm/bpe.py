"""Byte-pair encoding and decoding of a corpus, with token ids matching the tokenizers library.

Both jobs run as a single scan with no shuffle, in time linear in the text length. Rows are
processed independently, regardless of id. Other columns are ignored, and empty input produces no
rows. `tokenizer_path` is the JSON file of a byte-level BPE tokenizer.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tonearm.llm.documents import document_id, select_id_and_text
from tonearm.llm.prefix_bpe import PrefixBpe, validate_tokenizer
from tonearm.llm.tokenizing import WordEncoder, read_tokenizer
from tonearm.llm.workers import kept_between_tasks, map_blocks, prepare_workers


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`. Null or empty text produces no tokens.

    If `decode` is set, add a `decoded` column with the decoded text for round-trip validation.
    """
    definition = _read_validated_tokenizer(tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec, encoder = _load(definition)
        ids = encoder(batch["text"]).as_lists()
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        return (
            encoded.append_column("decoded", codec.decode(ids)) if decode else encoded
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return map_blocks(select_id_and_text(docs), encode_batch, schema, uses_kept=True)


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid byte
    sequences are replaced with U+FFFD.
    """
    definition = _read_validated_tokenizer(tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec, _ = _load(definition)
        return codec.decode(ids)

    prepare_workers(encoded_docs.sparkSession)
    return encoded_docs.select(
        document_id().alias("doc_id"), decode("ids").alias("text")
    )


def _read_validated_tokenizer(tokenizer_path: str) -> str:
    definition = read_tokenizer(tokenizer_path)
    validate_tokenizer(json.loads(definition))
    return definition


@kept_between_tasks
def _load(definition: str) -> tuple[PrefixBpe, WordEncoder]:
    codec = PrefixBpe(definition)
    return codec, WordEncoder(lambda words: map(codec.encode, words), codec.added)
