"""Cache of token ids for recently seen words, backed by fixed-size arrays."""

import numpy as np
import pyarrow as pa

from tonearm.llm.workers import binary_array, get_bytes_and_offsets, splitmix64_hash

# The last byte of each entry stores its length. Longer words are rare and are not cached.
_WORD_BYTES, _IDS_BYTES = 24, 41


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Unlike a dict, it allocates no per-word objects, so it uses little memory and frees all of it.
    """

    def __init__(self, num_slots: int):
        self._words = np.zeros((num_slots, _WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _IDS_BYTES), np.uint8)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up non-empty `words` and return a cache hit mask and the packed ids of the hits."""
        keys, slots, word_fits = self._locate(words)
        hit_mask = word_fits & (self._words.take(slots, axis=0) == keys).all(axis=1)
        entries = self._ids.take(slots[hit_mask], axis=0)
        lengths = entries[:, -1]
        data_mask = np.arange(_IDS_BYTES, dtype=np.uint8) < lengths[:, None]
        return hit_mask, binary_array(
            entries[data_mask], np.append(0, np.cumsum(lengths, dtype=np.int64))
        )

    def store(self, words: pa.Array, ids: pa.Array) -> None:
        keys, slots, word_fits = self._locate(words)
        entries, ids_fit = _pack_fixed_width(ids, _IDS_BYTES)
        cacheable = np.flatnonzero(word_fits & ids_fit)
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._words[unique_slots], self._ids[unique_slots] = (
            keys[cacheable[first_idx]],
            entries[cacheable[first_idx]],
        )

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries, word_fits = _pack_fixed_width(words, _WORD_BYTES)
        keys = entries.view(np.uint64)
        hashes = np.zeros(len(words), np.uint64)
        for key_part in keys.T:
            hashes = splitmix64_hash(hashes + key_part)
        return keys, (hashes % len(self._words)).astype(np.intp), word_fits


def _pack_fixed_width(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded entries with a trailing length byte, and a mask of the values that fit."""
    data, offsets = get_bytes_and_offsets(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    entries = windows[offsets[:-1]] * (
        np.arange(width, dtype=np.uint8) < lengths[:, None]
    )
    entries[:, -1] = lengths
    return entries, lengths < width
