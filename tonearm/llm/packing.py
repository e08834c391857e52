"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence length. Chunk lengths are aggregated into a
small histogram, which a cutting-stock solver turns into packing patterns. Chunks are then ranked
globally by length, and each chunk's sequence is derived from its rank alone.
"""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonearm.llm.cutting_stock import plan_patterns
from tonearm.llm.documents import (
    select_id_and_text,
    broadcast_if_small,
    unique_column_name,
)
from tonearm.llm.expressions import literal_array, array_bisect_right, let
from tonearm.llm.ranges import compute_balanced_ranges, sort_key
from tonearm.llm.tokenizing import (
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    library_encoder,
    read_tokenizer,
)
from tonearm.llm.workers import binary_array, map_blocks
from tonearm.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
# Lengths are rounded up into this many buckets to bound the size of the linear program. A chunk
# wastes half a bucket on average: under four tokens for a sequence length of 2,048.
LENGTH_CLASSES = 256

_CHUNKS_PER_TASK = 4_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with `tokenize_and_chunk` and assign sequences with `pack_chunks`."""
    return pack_chunks(tokenize_and_chunk(docs, tokenizer, capacity, eos_id), capacity)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Encode each text with a `tokenizers` file, append `eos_id`, and split every `capacity` ids.

    Each chunk has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and
    `ids` (little-endian uint32). A null or empty text yields one chunk holding only the EOS token.
    Rows with null or duplicate ids are processed normally. Other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = library_encoder(tokenizer_json)(batch["text"]).ended_with(
            eos_id
        )
        doc_tokens = np.diff(doc_offsets)
        n_chunks = -(-doc_tokens // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_chunks)
        start = (
            np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
        ) * capacity
        chunk_offsets = np.append(doc_offsets[doc_index] + start, len(ids))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": start,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_index],
                "ids": binary_array(ids, chunk_offsets),
            }
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_blocks(select_id_and_text(docs), chunk_batch, schema, uses_kept=True)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Both start at 0 with no gaps, and no sequence exceeds `capacity` tokens. Chunks in the same
    length bucket are ranked by a hash of id and start, spreading them across tasks to avoid skew.
    Duplicate rows are packed separately. A null length, or one outside 1 to `capacity`, raises
    `ValueError`. Other columns pass through without affecting packing. Empty input returns no rows.
    """
    id_col = unique_column_name(chunks, "piece")
    unassigned = chunks.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.withColumn(id_col, monotonically_increasing_id()), "pieces"
    )
    bucket_width = ceil(capacity / LENGTH_CLASSES)
    n_buckets = capacity // bucket_width
    bucket = least(F.ceil(col("length") / bucket_width), lit(n_buckets))
    bucketed = indexed.select(
        id_col,
        "length",
        when(col("length").between(1, capacity), bucket).alias("size"),
        sort_key(bucket, xxhash64("doc_id", "start", "length")).alias("key"),
    )
    demand = dict(bucketed.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(
            f"{demand[None]} pieces do not have a length from 1 to {capacity}"
        )

    ranges = compute_balanced_ranges(bucketed, col("key"), lit(1), _CHUNKS_PER_TASK)
    ranked = ranges.exchange(bucketed, "range").withColumn(
        "rank", ranges.rank("range", id_col)
    )
    packed = ranked.withColumn(
        "sequence_id", _sequence_id_for_rank(col("rank"), demand, n_buckets)
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("length").over(longest_first) - col("length")
    assignments = packed.select(id_col, "sequence_id", offset.alias("offset"))
    return indexed.join(broadcast_if_small(assignments, 3), id_col).drop(id_col)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, chunk `lengths` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("tokens")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_len = when(bit_count("tokens") == 1, col("tokens").cast("int")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("parts.length").alias("lengths"),
        rpad(token_ids, padded_len * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def _sequence_id_for_rank(
    rank: Column, demand: Mapping[int, int], n_buckets: int
) -> Column:
    """Map a chunk's global rank by length bucket to its sequence id.

    Each pattern takes a run of consecutive ranks from each of its buckets and distributes it across
    its sequences. The run table has a few entries per bucket, regardless of the number of chunks.
    """
    runs, n_sequences = [], 0
    for pattern, n_bins in plan_patterns(demand, n_buckets):
        runs += [
            (bucket, n_sequences, count, count * n_bins)
            for bucket, count in pattern.items()
        ]
        n_sequences += n_bins
    if not runs:
        return rank
    _, first_sequence_ids, chunks_per_sequence, run_lengths = zip(*sorted(runs))
    first_ranks = literal_array(np.cumsum([0, *run_lengths[:-1]]), "long")

    def compute_sequence_id(run_index: Column) -> Column:
        step = literal_array(chunks_per_sequence, "long")[run_index]
        sequence_offset = call_function("div", rank - first_ranks[run_index], step)
        return literal_array(first_sequence_ids, "long")[run_index] + sequence_offset

    return let(
        array_bisect_right(first_ranks, len(runs), rank) - 1, compute_sequence_id
    )
