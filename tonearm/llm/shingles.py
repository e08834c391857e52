"""Word shingling and pairwise comparison of a bounded number of shingle sets or sketches."""

from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tonearm.llm.workers import splitmix64_hash

# Probability, for a given sample size, that two similar sets fall below the overlap threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-9

_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    words produces a single shingle of all of them, and a text with no words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    # `ngram_hashes[n]` holds the hash of the `n + 1` words starting at each position.
    ngram_hashes = [splitmix64_hash(hashes)]
    for n in range(1, shingle_size):
        ngram_hashes.append(splitmix64_hash(ngram_hashes[-1][:-1] + hashes[n:]))

    sets = []
    offsets = word_lists.offsets.to_numpy().tolist()
    for start, end, n_bytes in zip(
        offsets, offsets[1:], pc.binary_length(trimmed).to_numpy()
    ):
        ngram_index = min(end - start, shingle_size) - 1
        shingles = np.sort(
            ngram_hashes[ngram_index][
                start : end - ngram_index if n_bytes else start
            ].view(np.int64)
        )
        sets.append(np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1])))
    return sets


def as_lists(sets: list[np.ndarray]) -> pa.ListArray:
    offsets = pa.array([0, *accumulate(map(len, sets))], pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets))


def min_sample_overlap(sample_size: int, similarity: Fraction) -> int:
    """Return a lower bound on the shared values in a sample from the union of two similar sets.

    The bound fails with probability at most `FALSE_NEGATIVE_PROBABILITY`.
    """
    binomial_pmf = (
        comb(sample_size, n) * similarity**n * (1 - similarity) ** (sample_size - n)
        for n in range(sample_size)
    )
    return sum(cdf <= FALSE_NEGATIVE_PROBABILITY for cdf in accumulate(binomial_pmf))


def count_pairwise_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Count the values shared by each pair of sets by summing over the values' posting lists."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    equals_next = values[order[1:]] == values[order[:-1]]
    equals_previous = np.append(False, equals_next)
    is_shared = equals_previous | np.append(equals_next, False)
    set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())[order[is_shared]]
    posting_list_ids = np.cumsum(~equals_previous[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_lists = posting_list_ids.max(initial=-1) + 1
    batch_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_lists, batch_size):
        entries = slice(*np.searchsorted(posting_list_ids, [start, start + batch_size]))
        membership = np.zeros((len(sets), min(batch_size, n_lists - start)), np.float32)
        membership[set_ids[entries], posting_list_ids[entries] - start] = 1
        overlaps += (membership @ membership.T).astype(np.int32)
    return overlaps


def union_sketch_sizes(
    sketches: pa.ListArray, set_sizes: np.ndarray, overlaps: np.ndarray
):
    """Count the distinct values in each pair of sketches, up to the lower of their two cutoffs.

    These values are a uniform sample of the union of the two sets; `overlaps` of them are in both.
    """
    sketch_arrays = np.split(
        sketches.flatten().to_numpy(), np.cumsum(sketches.value_lengths())[:-1]
    )
    no_cutoff = np.iinfo(np.int64).max
    cutoffs = np.array(
        [
            s[-1] if size > len(s) else no_cutoff
            for s, size in zip(sketch_arrays, set_sizes)
        ]
    )
    counts = np.array(
        [np.searchsorted(sketch, cutoffs, "right") for sketch in sketch_arrays],
        np.int32,
    )
    return counts + counts.T - overlaps


def find_connected_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-isolated nodes and, for each, the lowest node index in its component.

    `adjacency` must be symmetric. Its diagonal is cleared in place.
    """
    np.fill_diagonal(adjacency, False)
    nodes = np.flatnonzero(adjacency.any(axis=1))
    component_ids = np.full(len(adjacency), -1)
    for seed in nodes:
        frontier = [seed] if component_ids[seed] < 0 else []
        while len(frontier):
            component_ids[frontier] = seed
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return nodes, component_ids[nodes]
