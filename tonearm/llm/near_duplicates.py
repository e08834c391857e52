"""Near-duplicate document detection using bottom-k sketches.

1. A document's sketch is its `k` smallest shingle hashes. Identical shingle sets become one node.
2. Similar sets share most of their sketches, and therefore one of their rarest sketch values. Only
   those values are indexed (prefix filtering), which keeps common passages out of the posting lists.
3. Nodes that share posting lists are grouped, and the groups are split into blocks of bounded size.
   Two blocks are paired if they share a posting list. Node pairs are never materialized as rows.
4. Each block pair counts its sketch overlaps, and keeps as candidates the nodes whose union
   sketches indicate that they could meet the similarity threshold.
5. Only the candidates are shingled again. Exact Jaccard similarity on the full sets determines the
   edges, and each block pair emits a spanning forest of them.

In a large group, all nodes similar to the pivot (the most central node) are linked to it directly
and are not compared with each other, so a dense cluster takes linear time. The remaining nodes are
compared in block pairs, which is quadratic but distributed over all tasks. No group is truncated.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tonearm.llm import shingles
from tonearm.llm.documents import (
    select_id_and_text,
    broadcast_if_small,
    unique_column_name,
    text_hash,
    exclude_documents,
)
from tonearm.llm.workers import map_blocks
from tonearm.operators.graphs import connected_components
from tonearm.operators.joins import lookup_join
from tonearm.storage.scratch import materialize

# Limits on the average number of nodes and shingles per block. Blocks are processed in pairs.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 20
# Groups with more nodes than this are considered large and are split across several tasks.
LARGE_GROUP_NODES = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings: shingle size in `words` and minimum Jaccard `similarity`.

    `sketch_size` is the `k` of the bottom-k sketches; it affects performance, not the result.
    """

    words: int = 5
    similarity: float = 0.8
    sketch_size: int = 64

    def __post_init__(self):
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must be above 0, up to 1"
            )
        if not shingles.min_sample_overlap(self.sketch_size, self.ratio):
            raise ValueError(
                "Sketches this small could miss links at so low a similarity"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    def holds(self, shared, size_sum):
        """Check the exact Jaccard threshold, given intersection sizes and sums of set sizes.

        Accepts either columns or arrays.
        """
        return self.ratio.denominator * shared >= self.ratio.numerator * (
            size_sum - shared
        )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if it
    equals `doc_id`. Every edge is verified on full sets of 64-bit shingle hashes, and the threshold
    is inclusive. The probability that the sketches miss a given edge is below one in ten million.

    Text that is null or has no words produces no shingles or edges; long text is not truncated.
    Rows that share an id are separate documents. A row with a null id is matched like any other, and
    is kept only if all ids in its group are null. Other columns are ignored, and empty input
    produces no rows.
    """
    grouped = _assign_duplicate_groups(docs, likeness).withColumn(
        "component_id", col("keeper.doc_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one canonical row, with all its columns, per group from `group_near_duplicates`.

    The canonical row has the smallest id, with ties broken by the smallest text hash. Rows with the
    same id and text are deduplicated to one.
    """
    is_canonical = col("keeper").eqNullSafe(_dedup_sort_key()).alias("is_keeper")
    key_counts = (
        _assign_duplicate_groups(docs, likeness)
        .groupBy("doc_id", "text_hash", is_canonical)
        .count()
    )
    key_counts = materialize(key_counts, "verdicts")
    canonical_docs = exclude_documents(
        docs,
        key_counts.filter("NOT is_keeper").select("doc_id", "text_hash"),
        text_hash(),
    )
    if key_counts.filter("is_keeper AND count > 1").isEmpty():
        return canonical_docs
    hash_col = unique_column_name(docs, "content")
    return (
        canonical_docs.withColumn(hash_col, text_hash())
        .dropDuplicates(["doc_id", hash_col])
        .drop(hash_col)
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _assign_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles` and canonical row key (`keeper`)."""
    texts = select_id_and_text(docs).withColumn("text_hash", text_hash())
    sketches = materialize(_compute_sketches(texts, likeness), "sketches")
    identical_sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = identical_sets.agg(
        F.min(_dedup_sort_key()).alias("first"), first("sketch").alias("sketch")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    components = connected_components(_find_similarity_edges(texts, nodes, likeness))
    members = nodes.join(components, "node", "left").select(
        "digest", "first", coalesce("component", "node").alias("component")
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_digest = lookup_join(members, canonical_keys, ["component"]).select(
        "digest", "keeper"
    )
    return lookup_join(sketches, canonical_by_digest, ["digest"], "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        coalesce("keeper", _dedup_sort_key()).alias("keeper"),
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = shingles.compute_shingle_sets(batch["text"], likeness.words)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                "sketch": shingles.as_lists(
                    [hashes[: likeness.sketch_size] for hashes in shingle_sets]
                ),
            }
        )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>"
    return map_blocks(texts, sketch_batch, schema)


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`source`, `target`) that span each similarity graph component."""

    def compute_shingles(node_ids: DataFrame) -> DataFrame:
        return _compute_node_shingles(
            texts, nodes.join(node_ids, "node", "left_semi"), likeness
        )

    pivot_assignments = materialize(
        _assign_pivots(_build_prefix_postings(nodes, likeness)), "suspects"
    )
    large_groups = (
        pivot_assignments.groupBy("home")
        .count()
        .filter(col("count") > LARGE_GROUP_NODES)
    )
    large_group_nodes = lookup_join(
        pivot_assignments.select("node", "home"), large_groups, ["home"], "left_semi"
    )
    large_group_nodes = materialize(large_group_nodes, "crowded")
    pivot_matches = large_group_nodes
    if not large_group_nodes.isEmpty():
        required_nodes = large_group_nodes.select(
            explode(array("node", "home")).alias("node")
        ).distinct()
        shingle_sets = materialize(compute_shingles(required_nodes), "sets")
        pivot_matches = materialize(
            _filter_similar_to_pivot(large_group_nodes, shingle_sets, likeness),
            "settled",
        )

    block_pairs = _build_candidate_block_pairs(pivot_assignments, pivot_matches).join(
        nodes.select("node", "n_shingles", "sketch"), "node"
    )
    candidates = materialize(_screen(block_pairs, likeness), "candidates")
    edges = _verify_candidates(
        candidates.join(compute_shingles(candidates), "node"), likeness
    )
    return edges.union(pivot_matches.select("node", "home"))


def _build_prefix_postings(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Select each node's rarest sketch `values`, of which it shares one with any similar node.

    If two sketches share `min_overlap` values, the rarest of these is not among the
    `min_overlap - 1` most common in either. `centrality` sums the frequencies of a node's shared
    values.
    """
    sketch_values = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    value_counts = sketch_values.groupBy("value").count().filter(col("count") > 1)
    shared = lookup_join(sketch_values, value_counts, ["value"]).groupBy(
        "node", "n_shingles"
    )
    shared = shared.agg(
        sort_array(collect_list(struct("count", "value"))).alias("by_rarity"),
        F.sum("count").alias("centrality"),
    )
    ratio, size = likeness.ratio, col("n_shingles")
    # A set this small can only match sets that fit entirely in their sketches.
    is_small = size <= int(ratio * likeness.sketch_size)
    min_overlap = when(
        is_small, F.ceil(size * ratio.numerator / ratio.denominator)
    ).otherwise(shingles.min_sample_overlap(likeness.sketch_size, ratio))
    prefix_length = (F.size("by_rarity") - min_overlap + 1).cast("int")
    prefix = F.slice(col("by_rarity.value"), 1, prefix_length).alias("values")
    return shared.filter(prefix_length > 0).select(
        "node", "n_shingles", "centrality", prefix
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Assign a pivot (`home`) to each node that shares a posting list with another node.

    The pivot is the most central node across the node's posting lists.
    """
    entries = materialize(postings, "postings").withColumn("value", explode("values"))
    posting_lists = entries.groupBy("value").agg(
        count("*").alias("length"), F.max(struct("centrality", "node")).alias("centre")
    )
    shared_entries = lookup_join(
        entries.drop("values"), posting_lists.filter("length > 1"), ["value"]
    )
    return shared_entries.groupBy("node", "n_shingles").agg(
        F.max("centre")["node"].alias("home"), collect_list("value").alias("values")
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute the `shingles` of each `node` from the text of its first document."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = shingles.compute_shingle_sets(batch["text"], likeness.words)
        return pa.record_batch(
            {"node": batch["node"], "shingles": shingles.as_lists(shingle_sets)}
        )

    node_keys = broadcast_if_small(
        nodes.select("node", "first.doc_id", "first.text_hash"), 3
    )
    node_texts = lookup_join(texts, node_keys, ["doc_id", "text_hash"]).select(
        "node", "text"
    )
    shingle_sets = map_blocks(
        node_texts, shingle_batch, "node long, shingles array<long>"
    )
    return shingle_sets.dropDuplicates(["node"])


def _filter_similar_to_pivot(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the (`node`, `home`) pairs whose shingle sets meet the similarity threshold."""
    pivot_sets = shingle_sets.toDF("home", "theirs").join(
        members.select("home").distinct(), "home"
    )
    pairs = lookup_join(members.join(shingle_sets, "node"), pivot_sets, ["home"])
    overlap = F.size(array_intersect("shingles", "theirs"))
    is_similar = likeness.holds(
        overlap.cast("long"), F.size("shingles") + F.size("theirs")
    )
    return pairs.filter(is_similar).select("node", "home")


def _build_candidate_block_pairs(
    pivot_assignments: DataFrame, settled: DataFrame
) -> DataFrame:
    """Return each `node` with its `block` and every `other` block that may contain a match.

    Each group (`party`) holds the nodes with the same pivot (`home`) and the same `settled` flag,
    which marks nodes already matched to that pivot.
    """
    match_flags = settled.select("node", lit(True).alias("settled"))
    members = pivot_assignments.join(match_flags, "node", "left").fillna(
        {"settled": False}
    )
    block_counts = members.groupBy("home", "settled").agg(
        _required_block_count(pivot_assignments).alias("blocks")
    )
    entries = lookup_join(members, block_counts, ["home", "settled"]).select(
        "node", struct("home", "settled", "blocks").alias("party"), "values"
    )
    entries = materialize(entries, "parties").select(
        "node", "party", explode("values").alias("value")
    )
    groups_by_value = entries.groupBy("value", col("party").alias("host")).count()
    compare_within_group = (col("count") > 1) & ~col("party.settled")
    join_condition = (col("party") != col("host")) | compare_within_group
    group_pairs = lookup_join(
        entries, groups_by_value, ["value"], "inner", join_condition
    )
    group_pairs = group_pairs.select("node", "party", "host").distinct()
    block_index = pmod(xxhash64("node"), col("party.blocks"))
    other_block_indices = explode(sequence(lit(0).cast("long"), col("host.blocks") - 1))
    return group_pairs.withColumn("part", other_block_indices).select(
        "node",
        xxhash64("party", block_index).alias("block"),
        xxhash64("host", "part").alias("other"),
    )


def _required_block_count(rows: DataFrame) -> Column:
    """Return a block count that bounds block size and spreads large groups across tasks.

    For large groups, the target is a few block pairs per task.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_nodes = count("*")
    blocks_for_size = greatest(
        n_nodes / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    blocks_for_parallelism = least(
        n_nodes / LARGE_GROUP_NODES, lit(ceil(sqrt(4 * n_partitions)))
    )
    return F.ceil(greatest(blocks_for_size, blocks_for_parallelism))


def _screen(visits: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Filter each block pair (`cell`) by sketch overlap and assign nodes a candidate `group`."""
    sample_sizes = range(2 * likeness.sketch_size + 1)
    min_overlaps = np.array(
        [max(shingles.min_sample_overlap(n, likeness.ratio), 1) for n in sample_sizes]
    )

    def filter_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("node")
        sketches = block_pair["sketch"].combine_chunks()
        overlaps = shingles.count_pairwise_overlaps(sketches)
        union_sizes = shingles.union_sketch_sizes(
            sketches, block_pair["n_shingles"].to_numpy(), overlaps
        )
        pair_mask = (
            block_pair["block"].to_numpy() == block_pair["other"].to_numpy()[:, None]
        )
        row_indices, root_indices = shingles.find_connected_components(
            pair_mask & (overlaps >= min_overlaps[union_sizes])
        )
        candidates = block_pair.select(["cell", "node"]).take(row_indices)
        return candidates.append_column("group", block_pair["node"].take(root_indices))

    block_pair_key = xxhash64(least("block", "other"), greatest("block", "other"))
    block_pairs = visits.withColumn("cell", block_pair_key).groupBy("cell")
    return block_pairs.applyInArrow(
        filter_block_pair, "cell long, node long, group long"
    )


def _verify_candidates(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"]
        shingle_sets = group["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy()
        adjacency = likeness.holds(
            shingles.count_pairwise_overlaps(shingle_sets), sizes + sizes[:, None]
        )
        row_indices, root_indices = shingles.find_connected_components(adjacency)
        return pa.table(
            {"source": nodes.take(row_indices), "target": nodes.take(root_indices)}
        )

    return candidates.groupBy("cell", "group").applyInArrow(
        verify_group, "source long, target long"
    )
