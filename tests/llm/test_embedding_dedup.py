import math

import numpy as np
import pytest

from cellwake.llm import embedding_dedup, proximity, queries
from cellwake.llm.clusters import Clusters
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.support import to_multiset, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, base_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal -= (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * units(orthogonal)


def groups_by_brute_force(matrix: np.ndarray) -> list[tuple]:
    adjacency, labels = units(matrix) @ units(matrix).T >= 0.9, np.arange(len(matrix))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(matrix))
    ]


def test_query_matches_brute_force(spark, warehouse):
    matrix = np.array(
        [row["embedding"] for row in read_parquet_rows(warehouse, "embeddings")]
    )
    result = queries.embedding_groups(spark, warehouse).drop("audited_recall")
    assert to_multiset(result) == to_multiset(groups_by_brute_force(matrix))


def test_links_dense_clusters_chains_and_duplicates_across_small_shards(
    strained, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(300, 32)))
    chain = [base_vectors[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    dense_cluster = make_vectors_at_cosine(rng, base_vectors[[1] * 400], 0.99)
    duplicates = base_vectors[[2] * 300 + [3]]
    below_threshold = make_vectors_at_cosine(rng, base_vectors[4:50], 0.9 - 1e-9)
    scaled = make_vectors_at_cosine(rng, base_vectors[2:100], 0.98) * rng.lognormal(
        0, 3, (98, 1)
    )
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain[1:],
                dense_cluster,
                duplicates,
                below_threshold,
                scaled,
            ]
        )
    )
    vectors_df = table(strained, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    result = embedding_dedup.find_near_duplicates(
        vectors_df, recall=1.0, cluster_size=30
    )
    assert result.recall == 1 and to_multiset(result.groups) == to_multiset(
        groups_by_brute_force(matrix)
    )


def test_failed_audit_increases_probes_and_recall_holds_out_of_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_FIRST_PROBES", 1)
    monkeypatch.setattr(embedding_dedup, "FITTED_VECTORS", 400)
    monkeypatch.setattr(embedding_dedup, "AUDITED_VECTORS", 300)
    rng = np.random.default_rng(1)
    base_vectors = units(rng.normal(size=(1500, 48)))
    matrix = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9 + 1e-9)]
    )
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    result = embedding_dedup.find_near_duplicates(vectors_df, cluster_size=50)
    linked_rows = to_multiset(result.groups.where("n_links > 0"))
    assert 1 < result.probes < 30 and result.recall >= embedding_dedup.RECALL
    assert linked_rows <= to_multiset(groups_by_brute_force(matrix)) and len(
        linked_rows
    ) >= 0.9 * len(matrix)


def test_invalid_vectors_stay_unlinked_and_extreme_magnitudes_link_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (3, [1e300, 1e299]),
        (2, [1e-300]),
        (2, [1e-300]),
        (4, [1e-300, -0.0]),
        (1, [-1.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    expected_valid = [
        (1, 0, 1, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 2, 2, False),
    ]
    expected_invalid = [(n, 0, n, True) for n, _ in enumerate(invalid_vectors, 10)]
    result = embedding_dedup.find_near_duplicates(with_conflicting_columns(vectors_df))
    assert to_multiset(result.groups) == to_multiset(expected_valid + expected_invalid)
    assert to_multiset(
        embedding_dedup.find_near_duplicates(vectors_df.where("vec_id >= 10")).groups
    ) == to_multiset(expected_invalid)


def test_robust_prune_matches_per_node_reference():
    points = units(np.random.default_rng(2).normal(size=(70, 4)))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = []
    for node in range(len(points)):
        neighbours = []
        for alpha in (1, proximity.ALPHA):
            for candidate in np.argsort(distances[node])[1:]:
                if all(
                    alpha * distances[neighbour, candidate] > distances[node, candidate]
                    for neighbour in neighbours
                ):
                    neighbours.append(candidate)
        expected += [(node, neighbour) for neighbour in neighbours[:6]]
    assert to_multiset(proximity.robust_prune(points, degree=6).T) == to_multiset(
        expected
    )


def test_range_search_finds_all_matches_with_or_without_edges():
    points = units(np.random.default_rng(3).normal(size=(200, 3)))
    for edges in (proximity.robust_prune(points), np.zeros((2, 0), int)):
        matches = proximity.Graph.of(points, edges).range_search(points, 0.5, beam=2)
        assert to_multiset(matches.T) == to_multiset(
            np.argwhere(points @ points.T >= 0.5)
        )


@pytest.mark.parametrize("count, codebooks", [(1, 1), (256, 1), (1000, 2), (10**9, 4)])
def test_small_codebooks_support_any_cluster_count(count, codebooks):
    sample = units(np.random.default_rng(4).normal(size=(1000, 8)))
    clusters = Clusters.fit(sample, count)
    assert (
        count <= clusters.count <= 1.1 * count and len(clusters.codebooks) == codebooks
    )
    assert len(np.unique(clusters.nearest(sample, 1))) >= min(count, 1000) / 2
