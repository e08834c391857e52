"""Test graph and similarity operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

import pytest

from tests.compare import collect_sorted_rows, run_sql
from tonearm.operators import overlap_tiles, similarity
from tonearm.operators.graphs import connected_components, page_rank
from tonearm.operators.similarity import find_most_similar
from tonearm.queries.listening import artist_flow_rank


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(1_000, 1_200), 200))]
    edges += [(9_999, leaf) for leaf in range(5_000, 5_100)] + [
        (-1, -1),
        (-3, -2),
        (-2, -3),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    labels = sorted((node, min(component)) for node, component in components.items())
    assert collect_sorted_rows(actual) == [
        (node, label) for node, label in labels if node != label
    ]


def reference_page_rank(nodes: set, edges: Counter, iterations: int) -> dict:
    out_weights = Counter(source for source, _ in edges.elements())
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return {
        node: pytest.approx(rank, rel=1e-10) for node, rank in sorted(ranks.items())
    }


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_artist_flow_rank_matches_reference_page_rank(spark, folders, data):
    sql = "SELECT DISTINCT userId, sessionId, ts, artist FROM listen_events"
    plays = [
        play
        for play in collect_sorted_rows(run_sql(folders[data], sql))
        if None not in play
    ]
    edges = Counter(
        (a[3], b[3]) for a, b in pairwise(plays) if a[:2] == b[:2] and a[3] != b[3]
    )
    in_weights = Counter(target for _, target in edges.elements())
    ranks = reference_page_rank({play[3] for play in plays}, edges, 20)
    assert collect_sorted_rows(artist_flow_rank(spark, folders[data])) == [
        (artist, rank, in_weights[artist]) for artist, rank in ranks.items()
    ]


def test_dangling_and_isolated_nodes_distribute_rank_uniformly(spark):
    edges = Counter({(0, 1): 3, (1, 0): 1, (1, 2): 2, (0, 3): 1, (4, 2): 5})
    weighted_edges = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = spark.createDataFrame(
        weighted_edges, "source long, target long, weight long"
    )
    actual = page_rank(
        spark.range(6).toDF("node"), edges_df, iterations=7, damping=0.85
    )
    assert collect_sorted_rows(actual) == list(
        reference_page_rank(set(range(6)), edges, 7).items()
    )


def brute_force_neighbors(memberships, top_k, min_shared):
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    for item, groups in sorted(groups_by_item.items()):
        candidates = sorted(
            (
                -len(groups & other_groups) / len(groups | other_groups),
                other,
                len(groups & other_groups),
            )
            for other, other_groups in groups_by_item.items()
            if other != item and len(groups & other_groups) >= min_shared
        )
        for position, (neg_jaccard, other, shared_count) in enumerate(
            candidates[:top_k], start=1
        ):
            yield item, position, other, shared_count, -neg_jaccard


@pytest.mark.parametrize(
    ("huge_groups", "min_shared", "cells_per_tile", "list_items"),
    [(0, 2, 100, 1_000), (1, 1, 500, 25), (3, 2, 10**9, 1_000), (12, 3, 2_000, 50)],
)
def test_neighbors_match_brute_force_with_large_groups_and_many_tiles(
    spark, monkeypatch, huge_groups, min_shared, cells_per_tile, list_items
):
    monkeypatch.setattr(similarity, "_MAX_LIST_ITEMS", list_items)
    monkeypatch.setattr(overlap_tiles, "_CELLS_AT_ONCE", 50)
    rng = random.Random(huge_groups)
    group_sizes = [rng.randint(80, 120) for _ in range(huge_groups)] + [1, 2, 3, 8] * 40
    memberships = [
        (group, item)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(120 if size > 8 else 60), size)
    ]
    df = spark.createDataFrame(memberships + memberships[:20], "basket long, name long")
    neighbors = find_most_similar(
        df, ["basket"], ["name"], 3, min_shared, cells_per_tile
    )
    actual = neighbors.selectExpr(
        "item.name", "position", "partner.name other", "shared", "similarity"
    )
    assert collect_sorted_rows(actual) == list(
        brute_force_neighbors(memberships, 3, min_shared)
    )


def test_frequent_item_does_not_skew_tile_sizes(spark):
    rng = random.Random(0)
    groups = [
        (n, [*rng.sample(range(1, 1_000), 3), *[0][: n % 3 == 0]])
        for n in range(20_000)
    ]
    baskets = spark.createDataFrame(groups, "basket long, ids array<long>")
    items = spark.range(1_000).selectExpr("id", "1L AS groups", "0 AS marks")
    tiles = similarity._build_tiles(baskets, items, ["basket"], blocks=50).coalesce(8)
    tile_sizes = Counter(tiles.select("tile").toArrow()["tile"].to_pylist()).values()
    assert max(tile_sizes) <= 3 * median(tile_sizes)
