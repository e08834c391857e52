"""Iterative graph algorithms, checkpointed to limit recomputation after an executor failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tonearm.operators.joins import lookup_join, union_all
from tonearm.storage.scratch import materialize

_DANGLING_POOL_ID = -1
_ITERATIONS_PER_WRITE = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label nodes with the minimum node of their component, given edges (`source`, `target`).

    Returns `node` and `component` for every node except each component's minimum. Implements the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). It runs to convergence, in a number of iterations logarithmic in the path length.
    """
    links_df = edges_df.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    links_df = materialize(links_df.distinct(), "links")
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)), "links")
    return links_df.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(links_df: DataFrame, node_col: str) -> DataFrame:
    return links_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = lookup_join(
        links_df, _find_min_neighbours(links_df, "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(links_df, _find_min_neighbours(links_df, "high"), ["high"])
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = links_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank `rank` to `nodes_df` (`node`), using `edges_df` (`source`, `target`, `weight`).

    Dangling nodes (no outgoing edges) distribute their rank uniformly. They are lumped into one
    virtual pool node, as in Ipsen and Selee, "PageRank Computation, with Special Attention to
    Dangling Nodes" (2007). Each iteration is then just a join and a sum, with no total to collect
    between iterations.
    """
    nodes_df = materialize(
        nodes_df.withColumn("_id", monotonically_increasing_id()), "nodes"
    )
    links_df = materialize(_build_transition_links(nodes_df, edges_df), "links")
    is_from_pool = col("source") == _DANGLING_POOL_ID
    outgoing_rank = damping * col("rank") + when(is_from_pool, 1 - damping).otherwise(
        0.0
    )
    ranks_df = (
        links_df.filter(is_from_pool)
        .groupBy("target")
        .agg(F.sum("share"))
        .toDF("source", "rank")
    )
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(links_df, ranks_df, ["source"]).groupBy("target")
        ranks_df = contributions.agg(F.sum(outgoing_rank * col("share"))).toDF(
            "source", "rank"
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            ranks_df = materialize(ranks_df, "ranks")
    return nodes_df.join(ranks_df.toDF("_id", "rank"), "_id").drop("_id")


def _build_transition_links(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Compute the transition probability (`share`) from each `source` id to each `target` id.

    The pool node links to every node and receives a copy of every link into a dangling node.
    """
    ids_df = nodes_df.select("node", "_id")
    out_weights_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    endpoints_df = ids_df.join(out_weights_df, "node", "left")
    outgoing_df = lookup_join(
        edges_df, endpoints_df.toDF("source", "source_id", "total"), ["source"]
    ).select("source_id", "target", (col("weight") / col("total")).alias("share"))
    uniform_share = lit(1 / max(nodes_df.count(), 1))
    pool_links_df = ids_df.select(lit(_DANGLING_POOL_ID), "node", uniform_share).toDF(
        *outgoing_df.columns
    )
    target = col("target_id")
    is_dangling = col("total").isNull()
    targets = when(is_dangling, array(target, lit(_DANGLING_POOL_ID))).otherwise(
        array(target)
    )
    links_df = lookup_join(
        union_all([outgoing_df, pool_links_df]),
        endpoints_df.toDF("target", "target_id", "total"),
        ["target"],
    ).select(
        col("source_id").alias("source"), explode(targets).alias("target"), "share"
    )
    # A zero-weight self-loop keeps the pool node in the ranks even if there are no dangling nodes.
    return links_df.union(
        nodes_df.sparkSession.range(1).select(
            lit(_DANGLING_POOL_ID), lit(_DANGLING_POOL_ID), lit(0.0)
        )
    )
