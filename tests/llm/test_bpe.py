import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tonearm.llm import tokenizing
from tonearm.llm.bpe import decode_documents, encode_documents
from tonearm.llm.prefix_bpe import PrefixBpe
from tonearm.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tonearm.llm.tokenizing import WordEncoder, library_encoder, read_tokenizer

REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_str(read_tokenizer(name))
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
FRAGMENTS = [*"aaeeth0.,'s<=-  \n\n\t\r\x1c\x85  　́éΣ漢😀", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()


def library_ids(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec() -> PrefixBpe:
    return PrefixBpe(read_tokenizer(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encoding_matches_reference_and_round_trips(codec, texts):
    encoder = WordEncoder(lambda words: map(codec.encode, words), codec.added)
    ids = encoder(pa.array(texts, pa.string())).as_lists()
    assert (
        ids.to_pylist()
        == list(map(codec.encode, texts))
        == list(map(library_ids, texts))
    )
    assert codec.decode(ids).to_pylist() == texts


def test_repeated_characters_merge_left_to_right(codec):
    for text in (character * n for character in "a.-=0é" for n in range(1, 140)):
        assert codec.encode(text) == library_ids(text)


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_reference(name, texts):
    encoded = library_encoder(read_tokenizer(name))(pa.array(["cut off", *texts])[1:])
    assert encoded.as_lists().to_pylist() == [library_ids(text, name) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "two\nlines"
    definition = json.dumps(definition)
    ids = library_encoder(definition)(pa.array([text])).ids
    assert ids.tolist() == Tokenizer.from_str(definition).encode(text).ids


@pytest.mark.parametrize(("slots", "encoded_again"), [(1, 5), (10_000, 2)])
def test_word_cache_handles_collisions(monkeypatch, slots, encoded_again):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", slots)
    cache_misses = []
    words = ["a", "a\0", "\0", "b" * 10, "b" * 11, "b" * 300]
    encoder = WordEncoder(
        lambda texts: [cache_misses.append(t) or list(t.encode()) for t in texts], []
    )
    for _ in range(2):
        cache_misses.clear()
        assert encoder(pa.array(words)).as_lists().to_pylist() == [
            list(w.encode()) for w in words
        ]
    assert len(cache_misses) == encoded_again


def test_round_trip_report_matches_reference(spark, sample_folder, sample):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_ids(text)
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZERS[
            BYTE_TOKENIZER
        ].decode(ids, False)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual = bpe_round_trip(spark, sample_folder).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        build_expected_row(*row) for row in sample.items()
    )


def test_edge_case_rows_round_trip(odd, no_documents):
    encoded_df = encode_documents(odd, BYTE_TOKENIZER)
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(
        (i, library_ids(t)) for i, t in EDGE_CASE_ROWS
    )
    decoded = decode_documents(encoded_df, BYTE_TOKENIZER).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )
    assert encode_documents(no_documents, BYTE_TOKENIZER).collect() == []


def test_decoding_handles_nulls_unknown_ids_and_truncated_utf8(codec):
    truncated_ids = library_ids("😀")[:1]
    decoded = codec.decode(
        pa.array([None, [64, None, -1, 10**6, 65], truncated_ids], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        "",
        "ab",
        REFERENCE_TOKENIZERS[BYTE_TOKENIZER].decode(truncated_ids),
    ]


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(no_documents, WORD_TOKENIZER)
