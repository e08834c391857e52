import io
from zlib import crc32

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tests.llm.test_bpe import library_ids
from tonearm.llm.plane_format import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from tonearm.llm.queries import WORD_TOKENIZER, token_file_round_trip
from tonearm.llm.token_files import read_token_files, write_token_files


def expected_token_bytes(text: str | None) -> bytes:
    return np.array([*library_ids(text, WORD_TOKENIZER), 1], "<u4").tobytes()


def serialize_token_file(ids: np.ndarray, layout: Layout) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, tokens in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([(doc_id, False, len(tokens))], DOCUMENT_DTYPE), tokens)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 1, 100, 257])
def test_reads_arbitrary_token_ranges(plane_bits, id_bits, count):
    ids = np.random.default_rng(count).integers(2**id_bits, size=count).astype("<u4")
    reader = PlaneReader(
        io.BytesIO(serialize_token_file(ids, Layout(50, id_bits, plane_bits)))
    )
    assert reader.documents["n_tokens"].sum() == count
    for start, stop in [(0, count), (count // 3, count // 2), (count, count)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # Simulate corruption by flipping one bit.
    content = bytearray(
        serialize_token_file(np.arange(200, dtype="<u4"), Layout(100, 16, 8))
    )
    content[20] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.read(100, 103).tolist() == [100, 101, 102]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(content[:-1]))


def test_sample_round_trips_as_one_stream_ordered_by_doc_id(
    spark, sample_folder, sample
):
    expected, start = [], 0
    for doc_id in sorted(sample):
        token_bytes = expected_token_bytes(sample[doc_id])
        expected.append((doc_id, start, len(token_bytes) // 4, crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(token_file_round_trip(spark, sample_folder).collect()) == expected


def test_edge_case_rows_are_written_deterministically(spark, odd, tmp_path):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    for docs, output_dir in ((odd, first_dir), (odd.repartition(5), second_dir)):
        write_token_files(
            docs, str(output_dir), WORD_TOKENIZER, chunk_ids=999, plane_bits=1
        )
    assert all(
        f.read_bytes() == (second_dir / f.name).read_bytes()
        for f in first_dir.iterdir()
    )

    rows = sorted(
        read_token_files(spark, str(first_dir)).collect(), key=lambda row: row.start
    )
    actual = to_sorted_tuples((row.doc_id, row.ids) for row in rows)
    assert actual == to_sorted_tuples(
        (doc_id, expected_token_bytes(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_ids
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_empty_corpus_is_readable_and_not_overwritten(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path), WORD_TOKENIZER)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, str(tmp_path), WORD_TOKENIZER)
