"""Find each item's top-k neighbours within one tile of the sparse item co-occurrence matrix."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_AT_ONCE = 4_000_000

# Sparse counts as (flat cell indices, increments).
_Counts = tuple[np.ndarray, np.ndarray]


def _iter_cell_counts(batch: pa.RecordBatch, tile_width: int) -> Iterator[_Counts]:
    """Yield the co-occurrence counts for a batch of slot lists, in chunks of bounded size."""
    rows, columns = batch["rows"], batch["columns"]
    row_slots = rows.flatten().to_numpy()
    column_slots = columns.flatten().to_numpy()
    heights = rows.value_lengths().to_numpy()
    widths = columns.value_lengths().to_numpy()
    lengths = np.repeat(widths, heights).astype(np.int64)
    starts = np.repeat(np.cumsum(widths) - widths, heights)
    weights = np.repeat(batch["weight"].to_numpy(), heights)
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _CELLS_AT_ONCE)) + 1
    arrays = (row_slots.astype(np.int64), starts, lengths, weights)
    for slot, start, length, weight in zip(
        *(np.split(array, split_points) for array in arrays)
    ):
        cell_offsets = np.cumsum(length) - length
        positions = np.arange(length.sum()) + np.repeat(start - cell_offsets, length)
        yield np.repeat(slot * tile_width, length) + column_slots[positions], np.repeat(
            weight, length
        )


def _merge_counts(partial_counts: list[_Counts]) -> _Counts:
    cells, weights = map(np.concatenate, zip(*partial_counts))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights).astype(np.int64)


def find_top_similar_in_tile(
    batches: Iterator[pa.RecordBatch], tile_width: int, count: int, min_shared: int
) -> pa.RecordBatch:
    """Return each item's `count` nearest neighbours within a tile spanning one or two blocks.

    Each input row holds either the `rows` and `columns` slot lists common to `weight` groups, or
    a block's item metadata in `items`. Groups are streamed, so memory usage scales with the tile's
    non-zero cells rather than the number of groups.
    """
    partial_counts, block_metadata = [(np.empty(0, np.int64),) * 2], []
    for batch in batches:
        metadata_indices = np.flatnonzero(batch["items"].value_lengths())
        block_metadata += [batch["items"][index].values for index in metadata_indices]
        for chunk in _iter_cell_counts(batch, tile_width):
            partial_counts.append(chunk)
            if sum(len(cells) for cells, _ in partial_counts[1:]) >= _CELLS_AT_ONCE:
                partial_counts = [_merge_counts(partial_counts)]
    cells, overlap = _merge_counts(partial_counts)

    # Items are sorted by id, and therefore by slot. The lower block forms the tile's row axis.
    block_metadata.sort(key=lambda items: items[0]["id"].as_py())
    row_ids, row_group_counts, row_bitmasks = map(
        np.asarray, block_metadata[0].flatten()
    )
    column_ids, column_group_counts, column_bitmasks = map(
        np.asarray, block_metadata[-1].flatten()
    )
    row, column = np.divmod(cells, tile_width)
    overlap += np.bitwise_count(row_bitmasks[row] & column_bitmasks[column])
    is_candidate = (overlap >= min_shared) & (
        (row < column) | (len(block_metadata) > 1)
    )
    row = row[is_candidate]
    column = column[is_candidate]
    overlap = overlap[is_candidate]
    similarity = overlap / (
        row_group_counts[row] + column_group_counts[column] - overlap
    )

    item_ids = np.concatenate([row_ids[row], column_ids[column]])
    partner_ids = np.concatenate([column_ids[column], row_ids[row]])
    overlap = np.tile(overlap, 2)
    similarity = np.tile(similarity, 2)
    order = np.lexsort((partner_ids, -similarity, item_ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(item_ids[order], item_ids[order])
        < count
    ]
    columns = {
        "id": item_ids,
        "partner_id": partner_ids,
        "shared": overlap,
        "similarity": similarity,
    }
    return pa.record_batch(
        {name: values[top_indices] for name, values in columns.items()}
    )
