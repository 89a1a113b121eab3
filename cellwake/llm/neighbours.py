"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most likely buckets. The
required number of tables and probes depends on the data, so both are tuned: brute-force search on
a bounded query sample gives the ground truth, and the cheapest configuration that meets the target
recall is used. It never probes more buckets than one full table has. Extra tables reduce probing
but shuffle all vectors again, so they only pay off for large query sets.

Adjacent buckets are grouped into cells. A query is shuffled to each cell once, with the list of
buckets to probe. Candidates in a cell are scored exactly, largest norms first, and pruned when
their norm is too small to improve the query's current top k. Tables are searched a few at a time,
with results materialized between passes, which bounds the number of vector copies on disk.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    size,
    xxhash64,
)

from cellwake.llm.arrays import sizes_to_offsets, iter_batch_slices
from cellwake.llm.batches import parse_arrow_schema
from cellwake.llm.corpus import deduplicate_by_id
from cellwake.llm.polytopes import CrossPolytopes
from cellwake.llm.vectors import as_matrix, is_valid_embedding, lengths, pad_embeddings
from cellwake.operators.ranking import top_per_key
from cellwake.operators.skew import salted_join
from cellwake.workspace import materialize

NUM_HASH_TABLES = 8
RECALL = 0.97
TUNING_QUERIES = 200
VECTORS_PER_BUCKET = 512

# Each cell is split into a grid of blocks, each with up to about this many vectors and queries.
_BLOCK_ROWS = 16_384
_TABLES_PER_PASS = 2
_VALUES_PER_STEP = 2**19
# Shuffling a vector takes about as long as scoring it against this many queries.
_PAIRS_PER_TRANSFER = 1000
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    recall: float = RECALL,
    tables: int = NUM_HASH_TABLES,
    bucket_size: int = VECTORS_PER_BUCKET,
    seed: int = 0,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the double-precision inner product. A query never matches its own id,
    and ties go to the smaller id. Probing is tuned to reach ``recall`` on a sample of
    ``TUNING_QUERIES`` queries. Queries with too few results fall back to searching every bucket.

    Null, zero and non-finite vectors are dropped. The rest are deduplicated by id and zero-padded
    to a common dimension. ``tables`` is the maximum number of hash tables, and the ``scored``
    accumulator counts the pairs scored during the search.
    """
    vectors = _get_valid_vectors(vectors)
    queries = _get_valid_vectors(queries)
    dimensions = vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
    queries = materialize(pad_embeddings(queries, dimensions))
    # Ties go to smaller ids, so only the first count + 1 duplicates of a vector can be returned.
    candidates = top_per_key(
        pad_embeddings(vectors, dimensions),
        ["embedding"],
        ["vec_id"],
        count + 1,
        "copy",
    )
    num_vectors = vectors.count()
    hashes = CrossPolytopes.draw(dimensions, num_vectors / bucket_size, tables, seed)
    num_cells = max(
        2 * num_vectors // _BLOCK_ROWS,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    cells = _Cells(hashes, max(1, hashes.buckets // num_cells))
    index = materialize(candidates.drop("copy").withColumn("visits", cells.visits(1)))

    tables, num_probes = _tune(index, queries, hashes, count, recall)
    results = _search_index(
        index, queries, cells.of_first(tables), num_probes, count, scored
    )

    complete_ids = results.where(col("rank") == count).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    if incomplete_queries.isEmpty():
        return results
    complete_results = results.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_results.union(
        _search_index(
            index, incomplete_queries, cells.of_first(1), hashes.buckets, count, scored
        )
    )


@dataclass(frozen=True)
class _Cells:
    """Cells of ``width`` consecutive buckets per table, each identified by its first bucket."""

    hashes: CrossPolytopes
    width: int

    def of_first(self, tables: int) -> "_Cells":
        """Return a copy restricted to the first ``tables`` hash tables."""
        return replace(
            self, hashes=replace(self.hashes, signs=self.hashes.signs[:tables])
        )

    def visits(self, num_probes: int) -> Column:
        """Return the ``buckets`` an ``embedding`` probes in each table, grouped by ``cell``."""

        @arrow_udf("array<struct<cell: long, buckets: array<long>>>")
        def probe(embeddings: pa.Array) -> pa.Array:
            probed = self.hashes.probe(as_matrix(embeddings), num_probes)
            buckets = np.sort(probed.reshape(len(embeddings), -1))
            cells = buckets - buckets % self.hashes.buckets % self.width
            is_cell_start = np.diff(cells, prepend=-1) != 0
            offsets = np.append(
                np.flatnonzero(is_cell_start), is_cell_start.size
            ).astype(np.int32)
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
            cell_probes = pa.StructArray.from_arrays(
                [cells[is_cell_start], bucket_lists], ["cell", "buckets"]
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_cell_start.sum(axis=1)).astype(np.int32),
                cell_probes,
            )

        return probe("embedding")


class _TopKAccumulator:
    """Track the top-k candidates per query. Each query-vector pair may be submitted at most once.

    Matrix multiplication rounds differently across blocks, so it is only used to build a shortlist,
    with a tolerance. The shortlist is rescored in a fixed order to keep scores deterministic.
    """

    def __init__(
        self, queries: pa.Table, vectors: pa.Table, min_scores: np.ndarray, count: int
    ):
        self.scored = 0
        self._count = count
        self._shortlist = [np.zeros((2, 0), int)]
        self._query_ids, self._ids = (
            table["vec_id"].to_numpy() for table in (queries, vectors)
        )
        self._queries, self._vectors = (
            as_matrix(table["embedding"]) for table in (queries, vectors)
        )
        self._query_lengths, self.lengths = lengths(self._queries), lengths(
            self._vectors
        )
        self._margins = 1e-12 * self._query_lengths * self.lengths.max()
        self._best = np.repeat(min_scores[:, None], count, axis=1)

    def show(self, query_indices: np.ndarray, vector_indices: np.ndarray) -> None:
        """Score vectors against queries, pruning queries whose norm bound is below their top k."""
        upper_bounds = (
            self._query_lengths[query_indices] * self.lengths[vector_indices].max()
        )
        query_indices = query_indices[~(upper_bounds < self._floors(query_indices))]
        vectors = self._vectors[vector_indices].T
        self.scored += len(query_indices) * len(vector_indices)
        for batch_slice in iter_batch_slices(
            np.full(len(query_indices), len(vector_indices)), _VALUES_PER_STEP
        ):
            tile = query_indices[batch_slice]
            is_not_self = self._query_ids[tile, None] != self._ids[vector_indices]
            approx_scores = np.where(
                is_not_self, self._queries[tile] @ vectors, -np.inf
            )
            merged_scores = np.hstack([self._best[tile], approx_scores])
            self._best[tile] = np.partition(merged_scores, -self._count)[
                :, -self._count :
            ]
            query_idx, vector_idx = np.nonzero(
                is_not_self & ~(approx_scores < self._floors(tile)[:, None])
            )
            self._shortlist.append(
                np.stack([tile[query_idx], vector_indices[vector_idx]])
            )

    def pairs(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the row indices of each query's top-k vectors and those pairs' output columns."""
        query_idx, vector_idx = np.hstack(self._shortlist)
        scores = np.empty(len(query_idx))
        for batch_slice in iter_batch_slices(
            np.full(len(query_idx), self._vectors.shape[1]), _VALUES_PER_STEP
        ):
            scores[batch_slice] = (
                self._queries[query_idx[batch_slice]]
                * self._vectors[vector_idx[batch_slice]]
            ).sum(axis=1)
        order = np.lexsort((self._ids[vector_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        query_idx, vector_idx, scores = (
            values[order[ranks < self._count]]
            for values in (query_idx, vector_idx, scores)
        )
        return vector_idx, {
            "query_id": self._query_ids[query_idx],
            "vec_id": self._ids[vector_idx],
            "score": scores,
        }

    def _floors(self, query_indices: np.ndarray) -> np.ndarray:
        return self._best[query_indices, 0] - self._margins[query_indices]


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(col("vec_id").cast("long"), "embedding").where(
        is_valid_embedding()
    )
    return deduplicate_by_id(vectors, "vec_id", "embedding")


def _tune(
    index: DataFrame,
    queries: DataFrame,
    hashes: CrossPolytopes,
    count: int,
    recall: float,
) -> tuple[int, int]:
    """Return the cheapest table and probe counts that reach ``recall`` on a query sample."""
    sample = (
        queries.orderBy(xxhash64("vec_id"))
        .limit(TUNING_QUERIES)
        .toArrow()
        .sort_by("vec_id")
    )
    if not len(sample):
        return 1, 1

    def search_brute_force(batches):
        for batch in batches:
            top_k = _TopKAccumulator(
                sample, batch, np.full(len(sample), -np.inf), count
            )
            top_k.show(np.arange(len(sample)), np.arange(len(batch)))
            vector_indices, pairs = top_k.pairs()
            yield pa.record_batch(
                pairs | {"homes": batch["homes"].take(vector_indices)}
            )

    bucketed = index.select(
        "vec_id", "embedding", flatten("visits.buckets").alias("homes")
    )
    ground_truth = _top_k_per_query(
        bucketed.mapInArrow(search_brute_force, f"{_PAIRS_SCHEMA}, homes array<long>"),
        count,
    ).collect()
    if not ground_truth:
        return 1, 1
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), [row.query_id for row in ground_truth]
    )
    neighbour_buckets = np.array([row.homes for row in ground_truth])
    query_matrix = as_matrix(sample["embedding"])

    num_queries = queries.count()

    def cost_per_vector(config: tuple[int, int]) -> float:
        return config[0] * (
            _PAIRS_PER_TRANSFER + num_queries * config[1] / hashes.buckets
        )

    max_probes, configs = 16, [(1, hashes.buckets)]
    while True:
        hits = np.zeros(neighbour_buckets.shape, bool)
        for num_probes, probed_buckets in enumerate(
            hashes.probe(query_matrix, max_probes).transpose(2, 0, 1), 1
        ):
            hits |= probed_buckets[query_indices] == neighbour_buckets
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                configs.append((int(meets_recall.argmax()) + 1, num_probes))
        best_config = min(configs, key=cost_per_vector)
        if cost_per_vector((1, max_probes)) >= cost_per_vector(best_config):
            return best_config
        max_probes *= 2


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    cells: _Cells,
    num_probes: int,
    count: int,
    scored: Accumulator | None,
) -> DataFrame:
    """Probe ``num_probes`` buckets per table and materialize each query's top ``count`` matches."""
    queries = materialize(queries.withColumn("visits", cells.visits(num_probes)))
    grid_dims = (
        ceil(count_if(condition) / _BLOCK_ROWS)
        for condition in (~col("asks"), col("asks"))
    )
    bucket_range = range(len(cells.hashes.signs) * cells.hashes.buckets)
    grids = (
        _build_cell_entries(index, queries, bucket_range)
        .groupBy("cell")
        .agg(*grid_dims)
    )
    grids = materialize(
        grids.toDF("cell", "rows", "columns").where("rows * columns > 0")
    )

    results = _top_k_per_query(
        index.sparkSession.createDataFrame([], _PAIRS_SCHEMA).limit(0), count
    )
    buckets_per_pass = _TABLES_PER_PASS * cells.hashes.buckets
    for start in bucket_range[::buckets_per_pass]:
        kth_scores = results.where(col("rank") == count).select("query_id", "score")
        queries_with_threshold = queries.join(
            kth_scores.toDF("vec_id", "floor"), "vec_id", "left"
        )
        entries = _build_cell_entries(
            index,
            queries_with_threshold,
            bucket_range[start : start + buckets_per_pass],
        )
        candidates = _rerank(salted_join(entries, grids, ["cell"]), count, scored)
        results = materialize(
            _top_k_per_query(candidates.union(results.drop("rank")), count)
        )
    return results.select("query_id", "rank", "vec_id", "score")


def _build_cell_entries(
    index: DataFrame, queries: DataFrame, cell_range: range
) -> DataFrame:
    """Explode vectors and queries to one row per ``cell`` in range; ``asks`` flags query rows."""
    vector_rows = index.withColumn("asks", lit(False))
    query_rows = queries.withColumn("asks", lit(True))
    combined = vector_rows.unionByName(query_rows, allowMissingColumns=True)
    cell_probes = F.filter(
        "visits", lambda probe: probe["cell"].between(cell_range[0], cell_range[-1])
    )
    return combined.select("*", inline(cell_probes)).drop("visits")


def _rerank(entries: DataFrame, count: int, scored: Accumulator | None) -> DataFrame:
    """Return each query's top-k pairs per grid block, using ``floor`` as its score threshold."""
    block_ids = expr(
        """if(asks,
            transform(sequence(0, rows - 1), row -> row * columns + pmod(hash(vec_id), columns)),
            transform(sequence(0, columns - 1), at -> pmod(hash(vec_id), rows) * columns + at))"""
    )
    block_entries = entries.withColumn("block", explode(block_ids)).drop(
        "rows", "columns"
    )
    schema = parse_arrow_schema(_PAIRS_SCHEMA)

    def rerank(block: pa.Table) -> pa.Table:
        queries = block.filter(pc.field("asks"))
        vectors = block.filter(~pc.field("asks"))
        if not (len(queries) and len(vectors)):
            return schema.empty_table()
        top_k = _TopKAccumulator(
            queries, vectors, queries["floor"].fill_null(-np.inf).to_numpy(), count
        )
        probed_buckets, vector_buckets = (
            pc.list_flatten(table["buckets"]).to_numpy() for table in (queries, vectors)
        )
        query_indices = pc.list_parent_indices(queries["buckets"]).to_numpy()
        queries_by_bucket = {
            bucket: query_indices[probed_buckets == bucket]
            for bucket in np.unique(vector_buckets)
        }
        norm_bands = np.floor(
            2 * (np.log2(top_k.lengths.max()) - np.log2(top_k.lengths))
        )
        order = np.lexsort((vector_buckets, norm_bands))
        is_boundary = (np.diff(vector_buckets[order]) != 0) | (
            np.diff(norm_bands[order]) != 0
        )
        for vector_indices in np.split(order, np.flatnonzero(is_boundary) + 1):
            top_k.show(
                queries_by_bucket[vector_buckets[vector_indices[0]]], vector_indices
            )
        if scored is not None:
            scored.add(top_k.scored)
        return pa.table(top_k.pairs()[1])

    return block_entries.groupBy("cell", "block").applyInArrow(rerank, _PAIRS_SCHEMA)


def _top_k_per_query(pairs: DataFrame, count: int) -> DataFrame:
    """Return each query's top-k distinct pairs. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", dense_rank().over(rank_window))
    return ranked.where(col("rank") <= count).distinct()
