"""Single-pass, left-to-right byte-pair encoding without a merge queue.

Based on Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023): a token sequence is the
encoding of its text if and only if every adjacent pair is the encoding of its own text. Each prefix
therefore has a unique last token: of the tokens ending there, the one compatible with the last
token of the preceding prefix. An Aho-Corasick automaton over the vocabulary finds the candidates.
"""

import json
import re
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tonearm.llm.workers import binary_array, get_bytes_and_offsets

_PAIR_CACHE_SIZE = 1 << 18


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocab characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def validate_tokenizer(config: dict) -> None:
    """Raise `ValueError` unless the config describes a plain byte-level BPE tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class PrefixBpe:
    """Byte-level BPE encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        validate_tokenizer(config)
        vocabulary = config["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokenization (letters, digits, other) must match the library's Unicode tables.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

        byte_decoder = _unicode_to_bytes()
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {vocabulary[char]: (-1, None, None) for char in byte_decoder}
        self._learn_merges(config["model"]["merges"], vocabulary)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._origins:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()

        id_to_bytes = {token_id: text.encode() for text, token_id in self.added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(byte_decoder.get, token))
        self._content = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def _learn_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        """Record each token's merge rank and pair, unless earlier merges make it unreachable."""
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocabulary[left], vocabulary[right])
            if all(token_id in self._origins for token_id in pair) and self._compatible(
                *pair
            ):
                self._origins[vocabulary[left + right]] = (rank, *pair)
            self._ranks[pair] = rank

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order, checking for a merge across the token boundary that
        would have applied earlier. Ties in rank go to the leftmost merge.
        """
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, mapping added tokens directly to their ids."""
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self.added:
                ids.append(self.added[segment])
            else:
                for pre_token, _ in self._split(segment):
                    ids += self._encode_piece(pre_token)
        return ids

    def _encode_piece(self, pre_token: str) -> list[int]:
        last_tokens: list = [None] * len(pre_token)
        is_compatible = self.compatible
        for end, match in self._suffixes.iter(pre_token):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(pre_token) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._content) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = get_bytes_and_offsets(self._content.take(lookup_ids))
        list_offsets = np.cumsum(np.append(0, id_lists.value_lengths().fill_null(0)))
        texts = binary_array(data, byte_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
