import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tests.llm.test_bpe import library_ids
from tonearm.llm.cutting_stock import solve_lp_relaxation, plan_patterns
from tonearm.llm.packing import assemble_sequences, pack_documents, pack_chunks
from tonearm.llm.queries import BYTE_TOKENIZER, packed_pieces


def expected_pieces(rows, capacity: int):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 1], "<u4")
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def check_sequence_lengths(chunks, capacity: int) -> list[int]:
    """Assert that chunks are contiguous and fit the capacity; return token counts per sequence."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_linear_program_reaches_textbook_optimum():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    assert sum(bins for _, bins in solve_lp_relaxation(demand, 100)) == pytest.approx(
        452.25
    )
    assert sum(bins for _, bins in plan_patterns(demand, 100)) == 453


def test_solves_first_fit_decreasing_worst_case():
    demand = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sum(bins for _, bins in plan_patterns(demand, 100)) <= 9 * 10**9 + 1


@pytest.mark.parametrize("seed", range(20))
def test_patterns_satisfy_demand_exactly(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    demand = {
        rng.randint(1, capacity): rng.choice([1, 3, 500, 10**7]) for _ in range(25)
    }
    packed_counts = Counter()
    for pattern, bins in plan_patterns(demand, capacity):
        assert (
            bins > 0
            and sum(size * count for size, count in pattern.items()) <= capacity
        )
        packed_counts.update({size: count * bins for size, count in pattern.items()})
    assert packed_counts == demand


def test_packs_sample_losslessly_with_low_padding(spark, sample_folder, sample):
    chunks = packed_pieces(spark, sample_folder).collect()
    expected = expected_pieces(sample.items(), 2048)
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(
        (doc_id, start, length, crc32(ids), doc_tokens)
        for doc_id, start, length, doc_tokens, ids in expected
    )
    assert np.mean(check_sequence_lengths(chunks, 2048)) > 0.985 * 2048


def test_packs_and_assembles_edge_case_rows(odd):
    packed_df = pack_documents(odd, BYTE_TOKENIZER, capacity=301)
    chunks = packed_df.collect()
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(
        expected_pieces(EDGE_CASE_ROWS, 301)
    )
    lengths = check_sequence_lengths(chunks, 301)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 301, 7).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
    for sequence_id, length in enumerate(lengths):
        padding = 0 if length.bit_count() == 1 else 301 - length
        assert (
            np.frombuffer(sequences[sequence_id], "<u4")[length:].tolist()
            == [7] * padding
        )


def test_chunks_with_repeated_lengths_fill_sequences(spark):
    length = when(col("id") % 3 == 0, 4).otherwise(3).alias("length")
    chunks_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length
    )
    assert (
        check_sequence_lengths(pack_chunks(chunks_df, 10).collect(), 10) == [10] * 1000
    )
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_chunks(chunks_df, 3)


def test_empty_input_returns_no_sequences(no_documents):
    assert pack_documents(no_documents, BYTE_TOKENIZER).collect() == []
