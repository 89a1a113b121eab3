import math

import numpy as np
import pytest

from cellwake.llm import neighbours, queries
from tests.llm.support import read_parquet_rows
from tests.support import to_multiset, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors: dict, query_ids: list, k: int) -> float:
    """Check each query's result count, scores and ordering, then return recall@k."""
    rows, hits = sorted(result_df.collect()), 0
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert all(
            math.isclose(row.score, scores[row.vec_id], rel_tol=1e-12)
            for row in query_rows
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += len({row.vec_id for row in query_rows} & set(exact_top_k))
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_query_recall_is_at_least_90_percent(spark, large_warehouse):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(large_warehouse, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, large_warehouse), vectors, query_ids, 20
        )
        >= 0.9
    )


@pytest.mark.parametrize("bucket_size", [512, 8])
def test_recall_holds_beyond_tuning_sample_with_skewed_norms_and_dense_clusters(
    strained, monkeypatch, bucket_size
):
    monkeypatch.setattr(neighbours, "TUNING_QUERIES", 90)
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[0::3] = 3 * matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(0, 1e-3, (250, 24))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(strained, VECTORS_SCHEMA, list(vectors.items()))
    queries_df = vectors_df.where("vec_id % 5 = 0")
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, queries_df, 10, bucket_size=bucket_size
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 5), 10) >= 0.9


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (3, [5.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 5.0), (0, 2, 3, 5.0), (0, 3, 1, -5.0)]
    )


def test_results_do_not_depend_on_tables_per_pass_even_with_ties(spark, monkeypatch):
    matrix = np.random.default_rng(1).integers(-2, 3, (600, 8)).astype(float)
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    monkeypatch.setattr(neighbours, "_tune", lambda *args: (3, 2))

    def run_search(tables_per_pass: int):
        monkeypatch.setattr(neighbours, "_TABLES_PER_PASS", tables_per_pass)
        return to_multiset(
            neighbours.find_nearest_neighbours(
                vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, tables=3
            )
        )

    assert run_search(1) == run_search(3)


@pytest.mark.parametrize(
    "spread, share", [(0, 0.9), (0.7, 0.5)], ids=["unit", "uneven"]
)
def test_scores_fewer_pairs_than_brute_force(spark, spread, share):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(8000, 32))
    matrix *= (
        rng.lognormal(0, spread, (8000, 1)) / np.linalg.norm(matrix, axis=1)[:, None]
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    pair_counter = spark.sparkContext.accumulator(0)
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 5, scored=pair_counter
    )
    assert compute_recall(result_df, vectors, range(0, 8000, 20), 5) >= 0.9
    assert 0 < pair_counter.value < share * 400 * 8000


def test_query_is_sent_once_per_cell_when_probing_multiple_buckets(spark):
    cells = neighbours._Cells(
        neighbours.CrossPolytopes.draw(2, 16, tables=2, seed=0), width=6
    )
    [[cell_probes]] = (
        table(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])])
        .select(cells.visits(16))
        .collect()
    )
    cell_starts = [0, 6, 12, 16, 22, 28]
    assert cell_probes == [
        (start, list(range(start, stop)))
        for start, stop in zip(cell_starts, [*cell_starts[1:], 32])
    ]
