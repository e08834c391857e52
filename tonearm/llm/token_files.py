"""Store a corpus as a single stream of token ids in compressed, seekable files for training.

A directory contains `plane_format` files, whose names sort in stream order, and a manifest listing
each file's starting token offset. The manifest is written last, so an incomplete directory cannot
be read. The directory may be on any file system that PyArrow supports.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tonearm.llm.documents import select_id_and_text
from tonearm.llm.plane_format import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from tonearm.llm.ranges import compute_balanced_ranges, doc_id_sort_key
from tonearm.llm.sharding import record_size_bytes
from tonearm.llm.tokenizing import EOS_TOKEN_ID, library_encoder, read_tokenizer
from tonearm.llm.workers import (
    BATCH_SIZE,
    binary_array,
    block_slices,
    even_slices,
    prepare_workers,
)
from tonearm.storage.files import Files, join

MANIFEST_FILENAME = "manifest.json"
TEXT_BYTES_PER_FILE = 512 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = EOS_TOKEN_ID,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Write each document's token ids, followed by the EOS token `end_id`, in `doc_id` order.

    `tokenizer_path` is a `tokenizers` JSON file, and `output_dir` must be new or empty. Texts are
    shuffled once into ascending id ranges of equal byte size, and each task streams its range to a
    file. Task retries are idempotent: they write the same bytes and commit them with a rename.

    Null or empty text produces only `end_id`, and long texts span chunks. Null ids sort first.
    Rows with duplicate ids are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces a manifest with no files.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    layout = Layout(chunk_ids, max_token_id.bit_length(), plane_bits)
    files = Files(spark)
    output_dir = files.qualified(output_dir)
    if files.exists(output_dir) and not files.is_empty(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            filename = f"tokens-{first_batch['range'][0].as_py():08d}.bin"
            encoded = _encode_blocks(chain([first_batch], batches), definition, end_id)
            n_ids = _write_token_file(join(output_dir, filename), layout, encoded)
            yield pa.record_batch({"name": [filename], "n_ids": [n_ids]})

    prepare_workers(spark)
    texts_df = select_id_and_text(docs)
    ranges = compute_balanced_ranges(
        texts_df, doc_id_sort_key(), record_size_bytes(), TEXT_BYTES_PER_FILE
    )
    sorted_df = ranges.exchange(texts_df, "range").withColumn("key", doc_id_sort_key())
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "key").drop("key")
    written_files = sorted(
        sorted_df.mapInArrow(write_partition, "name string, n_ids long").collect()
    )
    starts = accumulate((file.n_ids for file in written_files), initial=0)
    entries = [
        {**file.asDict(), "start": start} for file, start in zip(written_files, starts)
    ]
    files.publish_text(
        join(output_dir, MANIFEST_FILENAME),
        json.dumps({"end_id": end_id, "files": entries}),
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` includes the EOS token and is packed as little-endian unsigned 32-bit integers.
    """
    files = Files(spark)
    input_dir = files.qualified(input_dir)
    entries = json.loads(files.read_text(join(input_dir, MANIFEST_FILENAME)))["files"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entries[i] for batch in batches for i in batch["id"].to_pylist()):
            yield from _read_token_file(join(input_dir, entry["name"]), entry["start"])

    prepare_workers(spark)
    file_indices_df = spark.range(len(entries), numPartitions=max(len(entries), 1))
    return file_indices_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    blocks = (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], BATCH_SIZE)
    )
    for block in blocks:
        token_ids, offsets = library_encoder(definition)(block["text"]).ended_with(
            end_id
        )
        doc_ids = block["doc_id"]
        fields = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)]
        yield np.rec.fromarrays(
            [np.asarray(field) for field in fields], DOCUMENT_DTYPE
        ), token_ids


def _write_token_file(
    path: str, layout: Layout, blocks: Iterator[tuple[np.ndarray, np.ndarray]]
) -> int:
    fs, target_path = _locate(path)
    temp_path = f"{target_path}.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        writer = PlaneWriter(stream, layout)
        for documents, token_ids in blocks:
            writer.add(documents, token_ids)
        writer.finish()
    fs.move(temp_path, target_path)
    return writer.n_ids


def _read_token_file(path: str, start: int) -> Iterator[pa.RecordBatch]:
    fs, source_path = _locate(path)
    with fs.open_input_file(source_path) as stream:
        reader = PlaneReader(stream)
        offsets = np.append(0, np.cumsum(reader.documents["n_tokens"]))
        for rows in even_slices(reader.documents["n_tokens"]):
            documents, batch_offsets = (
                reader.documents[rows],
                offsets[rows.start : rows.stop + 1],
            )
            doc_ids, is_null = documents["doc_id"].copy(), documents["is_null"].copy()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=is_null),
                    "start": start + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": binary_array(
                        reader.read(batch_offsets[0], batch_offsets[-1]),
                        batch_offsets - batch_offsets[0],
                    ),
                }
            )
