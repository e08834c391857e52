"""Sentence segmentation and word feature extraction for a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonearm.llm.workers import get_bytes_and_offsets, splitmix64_hash

# Prefixes of these byte lengths approximate stems, so learned weights generalize across suffixes.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Non-ASCII punctuation in UTF-8, as (lead byte, maximum second byte, length in bytes).
_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


class Sentences:
    """Lowercased sentences, split at newlines and at `.`, `!` or `?` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        data, self._text_edges = get_bytes_and_offsets(lines)
        is_sentence_end = data == ord("\n")
        is_sentence_end[1:] |= _IS_SENTENCE_TERMINATOR[data[:-1]] & (
            data[1:] <= ord(" ")
        )
        self._data = data
        self._edges = np.append(0, np.flatnonzero(is_sentence_end) + 1)
        self.text_of = np.searchsorted(self._text_edges, self._edges[:-1], "right") - 1

    def __len__(self) -> int:
        return len(self.text_of)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, feature hashes) for whole words, then for each stem length."""
        starts, ends = (
            np.flatnonzero(np.diff(self._letters(), prepend=False)).reshape(-1, 2).T
        )
        lengths = ends - starts
        sentence_indices = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self._edges))
        )
        padded = np.append(self._data, np.zeros(8, np.uint8))
        byte_windows = np.ndarray(len(self._data), "<u8", padded, strides=1)
        word_masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
        prefixes = byte_windows[starts] & word_masks
        suffixes = byte_windows[np.maximum(starts, ends - 8)] & word_masks
        yield sentence_indices, (
            splitmix64_hash(splitmix64_hash(suffixes) + lengths.astype("u8")) ^ prefixes
        ).view(np.int64)
        for stem_length in STEM_BYTES:
            eligible = np.flatnonzero(lengths >= stem_length)
            sentence_indices = sentence_indices[eligible]
            prefixes = prefixes[eligible]
            lengths = lengths[eligible]
            yield sentence_indices, (prefixes & _PREFIX_MASKS[stem_length]).view(
                np.int64
            )

    def holding(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence, feature) index pairs for matches in sorted `vocabulary`."""
        pair_keys = []
        for sentence_indices, hashes in self.features():
            feature_indices = (
                pc.index_in(hashes, pa.array(vocabulary, pa.int64()))
                .fill_null(-1)
                .to_numpy()
            )
            hits = np.flatnonzero(feature_indices >= 0)
            pair_keys.append(
                sentence_indices[hits] * len(vocabulary) + feature_indices[hits]
            )
        return np.divmod(np.unique(np.concatenate(pair_keys)), max(len(vocabulary), 1))

    def locate(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_code_points(self._text_edges[self.text_of[sentence_indices]])
        starts = self._edges[sentence_indices]
        ends = self._edges[sentence_indices + 1] - 1
        return to_code_points(starts) - text_starts, to_code_points(ends) - text_starts

    def _letters(self) -> np.ndarray:
        is_letter = _IS_LETTER[self._data]
        for lead_byte, max_second_byte, length in _PUNCTUATION:
            offsets = np.flatnonzero(self._data == lead_byte)
            offsets = offsets[self._data[offsets + 1] <= max_second_byte]
            is_letter[offsets[:, None] + np.arange(length)] = False
        return is_letter
