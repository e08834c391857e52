"""Tokenize batches of texts, encoding each distinct word only once."""

import os
from array import array
from collections.abc import Callable, Collection, Iterable, Sequence
from pathlib import Path
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonearm.llm.word_cache import WordCache
from tonearm.llm.workers import binary_array, get_bytes_and_offsets, kept_between_tasks

TOKEN_ID_DTYPE = np.dtype("<u4")
EOS_TOKEN_ID = 1
CACHED_WORDS = 600_000

EncodeFn = Callable[[list[str]], Iterable[list[int]]]

_WORDS_PER_CALL = 512
_SEPARATOR = b" 0"
# Matches the bytes of a word that starts at a split point and does not contain the separator.
_PLAIN_WORD_PATTERN = r"^[ \n][A-Za-z\xC3-\xE0][^0]*$"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXTS = [
    "One two,  three\n\nfour \n five's 6 78\t\n(nine) é É ten. ",
    " a.\nb_c-d",
]


class Encoded(NamedTuple):
    """Concatenated token ids for a batch of texts. Text `i` has `ids[edges[i]:edges[i + 1]]`."""

    ids: np.ndarray
    edges: np.ndarray

    def ended_with(self, end_id: int) -> "Encoded":
        ids = np.insert(self.ids, self.edges[1:], end_id)
        return Encoded(ids, self.edges + np.arange(len(self.edges)))

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.edges, pa.int32()), self.ids.view("<i4")
        )


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as JSON text. Relative paths resolve against `TOKENIZER_DIR`, if set.

    The JSON is serialized with the tasks, so executors do not need access to the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts word by word, caching the token ids of frequent words.

    Texts are split before a space or newline followed by non-whitespace, and between a letter and
    punctuation, but never next to one of the `added_tokens` strings. Common pre-tokenizers split at
    the same points, so concatenating the per-word ids gives the same result as encoding the whole
    text. `encode_fn` returns the token ids for each text in a list.
    """

    def __init__(self, encode_fn: EncodeFn, added_tokens: Collection[str]):
        self._encode = encode_fn
        self._separator = self._whole(_SEPARATOR)
        self._cache = WordCache(CACHED_WORDS)
        self._begins_word = np.arange(256) > ord(" ")
        # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
        self._begins_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._begins_word[[token.encode()[0] for token in added_tokens]] = False
        punctuation_bytes = set(punctuation.encode()) - set(
            "".join(added_tokens).encode()
        )
        self._is_mark = bytes(byte in punctuation_bytes for byte in range(256))

    def __call__(self, texts: pa.Array) -> Encoded:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._word_edges(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return Encoded(packed.view(TOKEN_ID_DTYPE), offsets)

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_offsets] = self._begins_word[
            data[whitespace_offsets + 1]
        ]
        is_boundary[text_offsets[1:] - 1] = False
        punctuation_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        is_boundary[punctuation_offsets] = _IS_LETTER[data[punctuation_offsets - 1]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self._cache.find(distinct_words)
        misses = np.flatnonzero(~is_cached)
        is_plain = np.asarray(
            pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD_PATTERN)
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        parts = [cached_ids]
        for indices, encode_fn in (
            (plain_misses, self._in_a_row),
            (other_misses, self._each),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                words = distinct_words.take(indices[start : start + _WORDS_PER_CALL])
                parts.append(encode_fn(words.to_numpy(zero_copy_only=False)))
        packed = pa.concat_arrays(parts)
        new_indices = np.append(plain_misses, other_misses)
        self._cache.store(distinct_words.take(new_indices), packed[len(cached_ids) :])
        return packed.take(
            np.argsort(np.append(np.flatnonzero(is_cached), new_indices), kind="stable")
        )

    def _each(self, words: Sequence[bytes]) -> pa.Array:
        return _pack_token_ids(
            self._encode([word.decode(errors="replace") for word in words])
        )

    def _in_a_row(self, words: Sequence[bytes]) -> pa.Array:
        """Encode words as one text with a separator after each, which halves the cost per word."""
        ids = self._whole(_SEPARATOR.join([*words, b""]))
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(ends) != len(words):
            return self._each(words)
        return binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return np.frombuffer(self._each([text])[0].as_py(), TOKEN_ID_DTYPE)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.binary())


@kept_between_tasks
def library_encoder(definition: str) -> Callable[[pa.Array], Encoded]:
    """Build an encoder matching `tokenizers` output without special tokens, truncation or padding.

    Falls back to encoding whole texts if word-level encoding gives different ids on probe texts.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_whole_texts(texts: pa.Array) -> Encoded:
        packed, offsets = get_bytes_and_offsets(
            _pack_token_ids(encode(texts.to_pylist()))
        )
        return Encoded(packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [*_PROBE_TEXTS, *(f"a {token} b" for token in added_tokens)]
    word_encoder = WordEncoder(encode, added_tokens)
    encodings_match = word_encoder(pa.array(probes)).as_lists().to_pylist() == encode(
        probes
    )
    return word_encoder if encodings_match else encode_whole_texts
