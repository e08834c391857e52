"""Exact top-k item similarity, using the Jaccard index of the groups each item belongs to.

Generating all item pairs in a group is quadratic in the group size. To avoid this:

* The few largest groups are never expanded into pairs. Each item has a bitmask with one bit per
  such group, and the overlap of two items is the number of set bits they share.
* Overlap in all other groups is computed as a tiled sparse matrix product. Items are partitioned
  into blocks, a group sends each tile one list per block, and a tile emits only each item's top
  neighbours. A group member is therefore replicated at most once per block, regardless of group
  size. Identical lists are pre-aggregated, so a popular item costs one row per neighbour rather
  than one per small group.
* Items that co-occur only in the largest groups are found from the bitmasks, without enumerating
  pairs.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    getbit,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tonearm.functions.clock import floor_div
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.overlap_tiles import find_top_similar_in_tile
from tonearm.operators.ranking import with_global_row_number, top_per_key
from tonearm.storage.scratch import materialize

_BITMASK_GROUPS = 8
# Maximum number of items per list, regardless of group or catalogue size.
_MAX_LIST_ITEMS = 1 << 18
_MAX_TASKS = 20_000


def find_most_similar(
    memberships_df: DataFrame,
    group: Sequence[str],
    item_cols: Sequence[str],
    count: int,
    min_shared: int,
    cells_per_tile: int = 5_000_000,
) -> DataFrame:
    """Find up to `count` nearest neighbours per item that share at least `min_shared` groups.

    Returns the `item` and `partner` structs, `position` (1-based, ties broken by partner), `shared`
    and `similarity`. The `group` columns must be integers. Duplicate memberships count once.
    """
    item_lookup_df = with_global_row_number(
        memberships_df.select(*item_cols).distinct(), item_cols, "id"
    )
    baskets_df = materialize(
        lookup_join(
            memberships_df.select(*group, *item_cols), item_lookup_df, item_cols
        )
        .groupBy(*group, floor_div("id", _MAX_LIST_ITEMS).alias("part"))
        .agg(collect_set("id").alias("ids")),
        "baskets",
    )
    bitmask, cell_count = _build_largest_group_bitmask(baskets_df, group)
    items_df = materialize(
        baskets_df.withColumn("mark", bitmask)
        .select(explode("ids").alias("id"), "mark")
        .groupBy("id")
        .agg(F.count("*").alias("groups"), bit_or("mark").alias("marks")),
        "items",
    )
    item_count = items_df.count()
    blocks_for_cells = min(math.isqrt(cell_count // cells_per_tile), item_count - 1)
    blocks = 1 + max(blocks_for_cells, item_count // _MAX_LIST_ITEMS)
    tile_width = item_count // blocks + 1

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield find_top_similar_in_tile(batches, tile_width, count, min_shared)

    tile_candidates_df = (
        _build_tiles(baskets_df.filter(bitmask == 0), items_df, group, blocks)
        .groupBy("tile")
        .applyInArrow(
            reduce_tile, "id long, partner_id long, shared long, similarity double"
        )
    )

    # Bitmasks undercount pairs that also share other groups; the tile result has the full count.
    candidates_df = (
        tile_candidates_df.unionByName(
            _find_bitmask_candidates(items_df, count, min_shared)
        )
        .groupBy("id", "partner_id")
        .agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    )
    top_df = top_per_key(
        candidates_df, ["id"], [desc("similarity"), "partner_id"], count, "position"
    )
    item_lookup_df = item_lookup_df.select("id", struct(*item_cols).alias("item"))
    result_df = lookup_join(
        top_df.join(item_lookup_df, "id"),
        item_lookup_df.toDF("partner_id", "partner"),
        ["partner_id"],
    )
    return result_df.select("item", "position", "partner", "shared", "similarity")


def _build_largest_group_bitmask(
    baskets_df: DataFrame, group: Sequence[str]
) -> tuple[Column, int]:
    """Return a bitmask column for the largest groups and the matrix cell count of the rest.

    Each of the largest groups gets its own bit. All other groups map to 0.
    """
    sizes_df = baskets_df.groupBy(*group).agg(F.sum(F.size("ids")).alias("size"))
    largest_groups = sizes_df.orderBy(desc("size")).limit(_BITMASK_GROUPS).collect()
    (total_cells,) = sizes_df.agg(F.sum(F.pow("size", 2))).first()
    bitmask = lit(0)
    for bit, (*key, _) in enumerate(largest_groups):
        bitmask = when(array(*group) == lit(key), 1 << bit).otherwise(bitmask)
    return bitmask, max(
        int(total_cells or 0) - sum(size**2 for *_, size in largest_groups), 0
    )


def _build_tiles(
    baskets_df: DataFrame, items_df: DataFrame, group: Sequence[str], blocks: int
) -> DataFrame:
    """Build the input for `find_top_similar_in_tile`.

    Tiles are small but compute-heavy, so they are partitioned evenly across tasks. An item's block
    is `id % blocks`, and its slot within that block is `id // blocks`.
    """

    def build_slot_list(block: Column) -> Column:
        members = F.filter("ids", lambda id_: id_ % blocks == block)
        slots = transform(members, lambda id_: (id_ / blocks).cast("int"))
        return struct(block.alias("block"), slots.alias("slots"))

    block_ids = array_distinct(transform("ids", lambda id_: id_ % blocks))
    slot_lists_df = baskets_df.select(
        *group, transform(block_ids, build_slot_list).alias("lists")
    )
    # Lists are never empty, but a non-outer generator would make Spark recompute each to check.
    list_pairs_df = (
        lookup_join(
            slot_lists_df,
            slot_lists_df.withColumnRenamed("lists", "other_lists"),
            group,
        )
        .select(inline_outer("lists").alias("block", "rows"), "other_lists")
        .select(
            "block", "rows", inline_outer("other_lists").alias("other_block", "columns")
        )
        .withColumn("lone", (F.size("rows") == 1) & (col("rows") == col("columns")))
        .filter("block < other_block OR (block = other_block AND NOT lone)")
        .groupBy("block", "other_block", "rows", "columns")
        .agg(F.count("*").alias("weight"))
    )
    block_metadata_df = (
        items_df.groupBy((col("id") % blocks).alias("block"))
        .agg(sort_array(collect_list(struct("id", "groups", "marks"))).alias("items"))
        .withColumn("other_block", explode(sequence(lit(0), lit(blocks - 1))))
    )
    low = least("block", "other_block")
    high = greatest("block", "other_block")
    tile_id = (high * (high + 1) / 2 + low).cast("int").alias("tile")
    num_partitions = min(blocks * (blocks + 1) // 2, _MAX_TASKS)
    # Use empty arrays because Arrow is slow to write long runs of null lists.
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("rows", "columns", "items")
    ]
    tiles_df = (
        union_all([list_pairs_df, block_metadata_df])
        .select(tile_id, *array_cols, "weight")
        .fillna(0, "weight")
    )
    return tiles_df.repartitionById(num_partitions, "tile")


def _find_bitmask_candidates(
    items_df: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Find neighbours that could reach an item's top `count` through bitmask groups alone.

    For the same number of shared bits, neighbours in fewer groups have higher similarity. Keeping
    the first `count` is therefore enough, plus one in case the item itself is among them.
    """
    items_df = items_df.filter(bit_count("marks") >= min_shared).select(
        "id", "groups", "marks"
    )
    bits = sequence(lit(0), lit(_BITMASK_GROUPS - 1))
    set_bit = explode(F.filter(bits, lambda bit: getbit("marks", bit) == 1)).alias(
        "bit"
    )
    least_frequent_df = top_per_key(
        items_df, ["marks"], ["groups", "id"], count + 1, "position"
    ).select(
        set_bit, col("id").alias("partner_id"), col("groups").alias("partner_groups")
    )
    candidates_df = (
        items_df.select("marks", set_bit)
        .distinct()
        .join(least_frequent_df, "bit")
        .groupBy("marks", "partner_id", "partner_groups")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    # Keep at most `count + 1` rows per bitmask and number of shared bits.
    top_candidates_df = top_per_key(
        candidates_df,
        ["marks", "shared"],
        ["partner_groups", "partner_id"],
        count + 1,
        "position",
    )
    union_size = col("groups") + col("partner_groups") - col("shared")
    return (
        items_df.join(broadcast(top_candidates_df), "marks")
        .filter(col("id") != col("partner_id"))
        .select(
            "id",
            "partner_id",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )
