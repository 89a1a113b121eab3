"""Validate graph algorithms and nearest-neighbour search against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from cellwake.operators.components import connected_components
from cellwake.operators.graphs import (
    symmetrize_edges,
    detect_communities,
    pagerank,
    propagate_labels,
)
from cellwake.operators.nearest import find_nearest_neighbours
from cellwake.plans.stations.queries import mobility_zones, station_importance
from cellwake.plans.stations.sql import DIRECTED_EDGES_SQL, UNDIRECTED_EDGES_SQL
from cellwake.workspace import materialize
from tests.support import to_multiset, sql_rows, table

EDGES_SCHEMA = "src string, dst string, weight long"


def exact_pagerank(nodes, edges):
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[index[dst], index[src]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def groups(pairs):
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return set(map(frozenset, members.values()))


def test_connected_components_of_chain_and_star_across_partitions(
    scattered, monkeypatch
):
    monkeypatch.setattr("cellwake.operators.components._EDGE_BYTES_PER_TASK", 1)
    chain = [f"c{n:04}" for n in range(600)]
    star = [f"h{n}" for n in range(300)]
    edges = [*pairwise(chain), *((node, star[7]) for node in star)]
    edges += [("", "é"), ("é", ""), ("x", "x")]
    edges_df = table(scattered, "src string, dst string", edges).repartition(8)
    expected = set(map(frozenset, [chain, star, ["", "é"], ["x"]]))
    assert groups(connected_components(edges_df).collect()) == expected
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_shuffled_pagerank_with_rank_sink_dangling_node_and_isolated_node(
    strained, monkeypatch
):
    monkeypatch.setattr("cellwake.operators.graphs._LINK_BYTES_PER_TASK", 100)
    edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 9), ("c", "d", 1), ("e", "c", 2)]
    scores = pagerank(
        table(strained, "node string", "abcdef"), table(strained, EDGES_SCHEMA, edges)
    )
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank("abcdef", edges), rel=0.001
    )


def test_station_importance_matches_exact_pagerank_within_tolerance(
    spark, small_warehouse
):
    edges = sql_rows(DIRECTED_EDGES_SQL, small_warehouse)
    stations = {
        row[0]: row for row in station_importance(spark, small_warehouse).collect()
    }
    scores = {name: row.score for name, row in stations.items()}
    assert scores == pytest.approx(exact_pagerank(list(stations), edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)
    in_degree = Counter(edge[1] for edge in edges)
    out_degree = Counter(edge[0] for edge in edges)
    assert all(
        row[1:3] == (in_degree[name], out_degree[name])
        for name, row in stations.items()
    )


def test_labels_propagate_by_weight_and_are_never_reassigned(spark):
    edges = [("a", "m", 2), ("b", "m", 1), ("c", "m", 1), ("m", "n", 1), ("n", "o", 50)]
    edges += [("a", "p", 3), ("b", "p", 1), ("p", "c", 1), ("y", "z", 1)]
    seeds = table(spark, "node string, label int", [("a", 7), ("b", 4), ("c", 4)])
    labels = propagate_labels(
        seeds, symmetrize_edges(table(spark, EDGES_SCHEMA, edges))
    )
    propagated = labels.where("step > 0")
    assert to_multiset(propagated) == to_multiset(
        [("m", 4, 1), ("p", 7, 1), ("n", 4, 2), ("o", 4, 3)]
    )


def test_detects_planted_communities_regardless_of_partitioning(spark, scattered):
    communities = [[f"{name}{n}" for n in range(6)] for name in "abc"] + [["y", "z"]]
    edges = [
        (*pair, 3) for community in communities for pair in combinations(community, 2)
    ]
    edges += [("a0", "b0", 1), ("b1", "c0", 1)]
    first, second = (
        to_multiset(
            detect_communities(symmetrize_edges(table(session, EDGES_SCHEMA, rows)))
        )
        for session, rows in ((spark, edges), (scattered, edges[::-1]))
    )
    assert first == second
    assert groups(first) == set(map(frozenset, communities))


def test_zones_have_high_modularity(spark, warehouse):
    edges = sql_rows(UNDIRECTED_EDGES_SQL, warehouse)
    result = mobility_zones(spark, warehouse).collect()
    zone_by_station = {row.base_station: row.zone_id for row in result}
    node_strength = Counter()
    zone_strength = Counter()
    intra_zone_weight = 0
    for src, dst, weight in edges:
        node_strength[src] += weight
        zone_strength[zone_by_station[src]] += weight
        intra_zone_weight += weight * (zone_by_station[src] == zone_by_station[dst])

    total = node_strength.total()
    assert to_multiset(row[:2] for row in result) == to_multiset(node_strength.items())
    assert all(
        zone_by_station[min(members)] == min(members)
        for members in groups(zone_by_station.items())
    )
    assert (
        intra_zone_weight / total
        - sum((strength / total) ** 2 for strength in zone_strength.values())
        > 0.5
    )


def haversine_metres(start, end):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (start, end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    return math.floor(2 * 6_371_000 * math.asin(half_chord) + 0.5)


@pytest.mark.parametrize("remote_targets", [0, 40])
def test_nearest_neighbours_for_clustered_and_distant_points(spark, remote_targets):
    rng = random.Random(remote_targets)

    def sample_cluster(stddev, count):
        return [(rng.gauss(126, stddev), rng.gauss(30, stddev)) for _ in range(count)]

    def sample_uniform(count):
        return [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]

    targets = (
        sample_cluster(0.2, 300)
        + sample_cluster(0.00005, 300)
        + [(126, 30)] * 100
        + sample_uniform(remote_targets)
    )
    edge_cases = [(126, 30), (-54, -30), (180, 0), (-180, 0), (0, 90), (0, -90)]
    queries = (
        sample_cluster(0.3, 60)
        + sample_cluster(0.0001, 60)
        + sample_uniform(60)
        + edge_cases
    )
    rng.shuffle(targets)
    expected = [
        (
            query_id,
            *min(
                (haversine_metres(query, target), n) for n, target in enumerate(targets)
            )[::-1],
        )
        for query_id, query in enumerate(queries)
    ]
    schema = "id int, position struct<longitude: double, latitude: double>"
    queries_df, targets_df = (
        table(spark, schema, enumerate(points)) for points in (queries, targets)
    )
    assert to_multiset(find_nearest_neighbours(queries_df, targets_df)) == to_multiset(
        expected
    )


def test_dense_cliques_deterministically_form_one_community_each(spark):
    rng = random.Random(0)
    cliques = [[f"{name}{n}" for n in range(400)] for name in "abcd"]
    edges = [
        (*pair, rng.randint(1, 100))
        for nodes in cliques
        for pair in combinations(nodes, 2)
    ]
    graph = materialize(symmetrize_edges(table(spark, EDGES_SCHEMA, edges)))
    communities = to_multiset(detect_communities(graph))
    assert groups(communities) == set(map(frozenset, cliques))
    assert to_multiset(detect_communities(graph.repartition(3))) == communities
