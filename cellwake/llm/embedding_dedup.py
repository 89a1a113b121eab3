"""Group near-duplicate embeddings using a robust-pruned proximity graph.

1. Collapse identical vectors into one node. Assign each node to its two nearest clusters, the
   nearer being its primary cluster (``home``), and split oversized clusters into shards.
2. Build a graph in each shard by robust pruning, then merge each node's adjacency lists.
3. For each node, run a range search from the medoid of every shard in its nearest clusters.
   If a match, or one of its near-duplicate neighbours, has a different primary cluster, the
   search follows the merged graph into that cluster in the next round.
4. Verify candidates in double precision. Each link is counted once, in the primary cluster of
   its smaller id. Tasks emit counts and spanning edges, so a group's pairs are never materialized.
5. Measure recall by comparing a bounded sample of nodes with all others by brute force. While
   recall is below the target, repeat the search with more probes and a wider beam.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    ifnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cellwake.llm import proximity
from cellwake.llm.arrays import label_components, build_list_array
from cellwake.llm.batches import parse_arrow_schema
from cellwake.llm.clusters import Clusters
from cellwake.llm.corpus import deduplicate_by_id
from cellwake.llm.vectors import as_unit_vectors, is_valid_embedding, pad_embeddings
from cellwake.operators.components import connected_components
from cellwake.operators.skew import lookup_join, get_shuffle_partitions
from cellwake.workspace import materialize

THRESHOLD = 0.9
RECALL = 0.97
FITTED_VECTORS = 8192
AUDITED_VECTORS = 2048
VECTORS_PER_CLUSTER = 512

_CLUSTER_OVERLAP = 2
_FIRST_PROBES, _FIRST_BEAM, _WIDENING = 4, 8, 3
_QUERIES_PER_BLOCK = 8192
_QUERIES_PER_TILE = 256
# Well above single-precision rounding error, so that no candidate is lost to rounding.
_TOLERANCE = 1e-4

_NODE_COLUMNS = ["vec_id", "embedding", "copies"]
_ADJACENCY_SCHEMA = "vec_id long, neighbours array<long>, exits array<long>"
_MATCHES_SCHEMA = (
    "vec_id long, partners long, links long, anchor long, exits array<long>"
)


@dataclass(frozen=True)
class NearDuplicates:
    """The duplicate ``groups``, the ``recall`` measured on a sample, and the ``probes`` used."""

    groups: DataFrame
    recall: float
    probes: int


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    cluster_size: int = VECTORS_PER_CLUSTER,
) -> NearDuplicates:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Pairs below the threshold are never linked. ``groups`` has one row per ``vec_id`` with
    ``n_links`` (the number of linked rows), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). Null, zero and non-finite vectors have
    no links, shorter vectors are zero-padded, and other columns are not read. Empty input
    produces no rows.

    Clusters are fitted on ``FITTED_VECTORS`` nodes and the ``recall`` target is checked on the
    links of ``AUDITED_VECTORS`` nodes, but every row is indexed and queried. The cost of a group
    of distinct near duplicates grows with its link count and is split into tasks of bounded size.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    valid_rows = rows.where(is_valid_embedding())
    valid_rows = pad_embeddings(
        valid_rows, valid_rows.agg(F.max(size("embedding"))).first()[0] or 1
    )
    nodes = valid_rows.groupBy("embedding").agg(F.min("vec_id"), F.count("*"))
    nodes = materialize(nodes.toDF("embedding", "vec_id", "copies"))
    if not (total := nodes.count()):
        return NearDuplicates(
            _build_report(rows, lit(0).cast("long"), col("vec_id")), 1.0, 0
        )

    training_sample = as_unit_vectors(
        _sample(nodes, total, FITTED_VECTORS, seed=0)["embedding"]
    )
    clusters = Clusters.fit(training_sample, math.ceil(total / cluster_size))
    index = _Index.build(
        nodes, clusters, 2 * _CLUSTER_OVERLAP * cluster_size, threshold
    )
    truth = _count_exact_neighbours(
        nodes, _sample(nodes, total, AUDITED_VECTORS, seed=1), threshold
    )

    probes, beam = _FIRST_PROBES, _FIRST_BEAM
    while True:
        matches = index.search(probes, beam)
        measured_recall = _measure_recall(matches, truth)
        if measured_recall >= recall or probes >= clusters.count and beam >= total:
            groups = _assign_groups(rows, valid_rows, nodes, matches)
            return NearDuplicates(groups, measured_recall, min(probes, clusters.count))
        probes = probes * _WIDENING
        beam = beam * _WIDENING


@dataclass(frozen=True)
class _Index:
    """A materialized proximity graph and the number of ``shards`` in each ``cluster``.

    Each node has ``clusters``, ``neighbours`` and ``exits``. ``exits`` lists the clusters to
    search next: the primary clusters of the node and of its near-duplicate neighbours.
    """

    graph: DataFrame
    layout: DataFrame
    clusters: Clusters
    threshold: float

    @classmethod
    def build(
        cls, nodes: DataFrame, clusters: Clusters, shard_size: int, threshold: float
    ) -> "_Index":
        """Build a pruned graph per shard and merge each node's adjacency lists across shards."""
        arrow_schema = parse_arrow_schema(_ADJACENCY_SCHEMA)

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            primary_clusters = shard["home"].to_numpy()
            unit_vectors = as_unit_vectors(shard["embedding"])
            edges = proximity.robust_prune(unit_vectors)
            match_edges = edges[
                :,
                proximity.paired_dot_products(unit_vectors, unit_vectors, edges)
                >= threshold,
            ]
            neighbours = build_list_array(len(ids), edges[0], ids[edges[1]])
            exits = build_list_array(
                len(ids), match_edges[0], primary_clusters[match_edges[1]]
            )
            return pa.table([ids, neighbours, exits], schema=arrow_schema)

        def merge_arrays(col_name: str) -> Column:
            return array_distinct(flatten(collect_list(col_name))).alias(col_name)

        nodes = materialize(
            nodes.withColumn("clusters", _nearest_clusters(clusters, _CLUSTER_OVERLAP))
        )
        by_cluster = _explode_memberships(nodes).groupBy("cluster")
        layout = materialize(
            by_cluster.agg(ceil(F.count("*") / shard_size).alias("shards"))
        )
        members = lookup_join(_explode_memberships(nodes), layout, ["cluster"], "inner")
        shards = _repartition_and_group(
            members.withColumn("shard", _hash_shard_id("shards")), "cluster", "shard"
        )
        adjacency = shards.applyInArrow(build_shard_graph, _ADJACENCY_SCHEMA).groupBy(
            "vec_id"
        )
        graph = nodes.join(
            adjacency.agg(merge_arrays("neighbours"), merge_arrays("exits")), "vec_id"
        )
        graph = graph.withColumn(
            "exits", array_union("exits", F.slice("clusters", 1, 1))
        )
        return cls(materialize(graph), layout, clusters, threshold)

    def search(self, probes: int, beam: int) -> DataFrame:
        """Query the index with every node and return the matches. No node probes a cluster twice."""
        probe_clusters = array_union(
            "clusters", _nearest_clusters(self.clusters, probes)
        ).alias("clusters")
        queries = materialize(self.graph.select(*_NODE_COLUMNS, probe_clusters))
        visited = []
        results = []
        while True:
            results.append(
                materialize(self._visit(_explode_memberships(queries), beam))
            )
            visited.append(_explode_memberships(queries).select("vec_id", "cluster"))
            exits = results[-1].select("vec_id", explode("exits").alias("cluster"))
            frontier = exits.join(
                reduce(DataFrame.union, visited), exits.columns, "left_anti"
            )
            frontier = frontier.groupBy("vec_id").agg(
                collect_set("cluster").alias("clusters")
            )
            if (frontier := materialize(frontier)).isEmpty():
                return reduce(DataFrame.union, results).where("partners > 0")
            queries = materialize(
                self.graph.select(*_NODE_COLUMNS).join(frontier, "vec_id")
            )

    def _visit(self, queries: DataFrame, beam: int) -> DataFrame:
        """Run each block of a cluster's queries against every shard of that cluster."""
        arrow_schema = parse_arrow_schema(_MATCHES_SCHEMA)
        threshold = self.threshold

        def search(rows: pa.Table) -> pa.Table:
            return pa.table(_search_shard(rows, threshold, beam), schema=arrow_schema)

        num_blocks = ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        task_layout = materialize(
            queries.groupBy("cluster").agg(num_blocks).join(self.layout, "cluster")
        )
        members = lookup_join(
            _explode_memberships(self.graph), task_layout, ["cluster"], "inner"
        )
        members = members.withColumns(
            {"shard": _hash_shard_id("shards"), "block": _explode_shard_ids("blocks")}
        )
        query_rows = lookup_join(
            queries.drop("home"), task_layout, ["cluster"], "inner"
        )
        query_rows = query_rows.withColumns(
            {"shard": _explode_shard_ids("shards"), "block": _hash_shard_id("blocks")}
        )
        combined = members.unionByName(query_rows, allowMissingColumns=True).drop(
            "shards", "blocks"
        )
        return _repartition_and_group(
            combined, "cluster", "shard", "block"
        ).applyInArrow(search, _MATCHES_SCHEMA)


def _search_shard(rows: pa.Table, threshold: float, beam: int) -> list:
    """Search one shard, using the rows with a null ``home`` as queries.

    Returns, for each node involved, ``partners`` (the number of nodes matched here), ``links``
    (the number of rows those nodes represent), ``anchor`` (a representative of its local connected
    component) and ``exits`` (the clusters to search next).
    """
    rows, cluster = rows.sort_by("vec_id"), rows["cluster"][0].as_py()
    ids, row_to_node = np.unique(rows["vec_id"].to_numpy(), return_inverse=True)
    is_query = rows["home"].is_null().to_numpy()
    copies = np.zeros_like(ids)
    copies[row_to_node] = rows["copies"].to_numpy()
    shard = rows.filter(~is_query)
    queries = as_unit_vectors(rows["embedding"].filter(is_query))
    unit_vectors = as_unit_vectors(shard["embedding"])
    is_primary = shard["home"].to_numpy() == cluster

    targets = pc.index_in(
        pc.list_flatten(shard["neighbours"]), shard["vec_id"]
    ).fill_null(-1)
    edges = np.stack([pc.list_parent_indices(shard["neighbours"]), targets])
    graph = proximity.Graph.of(unit_vectors, edges[:, edges[1] >= 0])
    exit_clusters, exit_codes = np.unique(
        pc.list_flatten(shard["exits"]), return_inverse=True
    )
    shape = (len(shard), len(exit_clusters))
    exit_bitsets = proximity.pack_bitsets(
        pc.list_parent_indices(shard["exits"]), exit_codes, shape
    )

    all_nodes = np.arange(len(ids))
    (match_counts, link_counts), labels, next_probes = (
        np.zeros((2, len(ids)), np.int64),
        all_nodes,
        [],
    )
    for offset in range(0, len(queries), _QUERIES_PER_TILE):
        tile, query_nodes = (
            array[offset : offset + _QUERIES_PER_TILE]
            for array in (queries, row_to_node[is_query])
        )
        matches = graph.range_search(tile, threshold - _TOLERANCE, beam)
        matches = matches[
            :, proximity.paired_dot_products(tile, unit_vectors, matches) >= threshold
        ]
        matched_queries, merged_exits = proximity.union_bitsets(exit_bitsets, matches)
        row_indices, bit_indices = proximity.unpack_bitsets(merged_exits)
        next_probes.append(
            np.stack(
                [query_nodes[matched_queries[row_indices]], exit_clusters[bit_indices]]
            )
        )

        pairs = np.stack([query_nodes[matches[0]], row_to_node[~is_query][matches[1]]])
        pairs = pairs[:, is_primary[matches[1]] & (pairs[1] < pairs[0])]
        np.add.at(match_counts, pairs.ravel(), 1)
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        labels = label_components(len(ids), np.hstack([pairs, [all_nodes, labels]]))

    next_probes = np.hstack(next_probes)
    next_probes = next_probes[:, next_probes[1] != cluster]
    output_nodes = np.union1d(np.flatnonzero(match_counts), next_probes[0])
    columns = (
        ids,
        match_counts,
        link_counts,
        ids[labels],
        build_list_array(len(ids), *next_probes),
    )
    return [column.take(output_nodes) for column in columns]


def _count_exact_neighbours(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Materialize brute-force near-duplicate counts for the sampled nodes, omitting zeros."""
    ids = sample["vec_id"].to_numpy()
    queries = as_unit_vectors(sample["embedding"])

    def count_matches(batches):
        counts = np.zeros_like(ids)
        for batch in batches:
            for offset in range(0, len(batch), _QUERIES_PER_TILE):
                tile = batch.slice(offset, _QUERIES_PER_TILE)
                is_match = queries @ as_unit_vectors(tile["embedding"]).T >= threshold
                counts += (is_match & (ids[:, None] != tile["vec_id"].to_numpy())).sum(
                    axis=1
                )
        yield pa.record_batch({"vec_id": ids[counts > 0], "count": counts[counts > 0]})

    counts = nodes.mapInArrow(count_matches, "vec_id long, count long")
    return materialize(counts.groupBy("vec_id").agg(F.sum("count").alias("actual")))


def _measure_recall(matches: DataFrame, truth: DataFrame) -> float:
    """Return the lower of overall link recall and mean per-node recall on the sample.

    The per-node mean prevents large duplicate groups from masking misses elsewhere.
    """
    joined = matches.join(broadcast(truth), "vec_id")
    num_found, recall_sum = joined.agg(
        F.sum("partners"), F.sum(joined["partners"] / joined["actual"])
    ).first()
    num_links, num_nodes = truth.agg(F.sum("actual"), F.count("*")).first()
    return (
        min((num_found or 0) / num_links, round(recall_sum or 0, 9) / num_nodes)
        if num_nodes
        else 1.0
    )


def _assign_groups(
    rows: DataFrame, valid_rows: DataFrame, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Propagate each node's link count and component id to all rows with the same embedding."""
    edges = matches.where("vec_id != anchor").selectExpr(
        "vec_id AS src", "anchor AS dst"
    )
    labels = connected_components(edges).toDF("vec_id", "component")
    component_ids = materialize(
        labels.groupBy("component").agg(F.min("vec_id").alias("least_id"))
    )
    linked_nodes = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        lookup_join(labels, component_ids, ["component"], "inner"), "vec_id"
    )
    node_groups = nodes.join(linked_nodes, "vec_id", "left").selectExpr(
        "embedding",
        "copies - 1 + ifnull(links, 0) AS links",
        "ifnull(least_id, vec_id) AS least_id",
    )
    duplicates = lookup_join(
        valid_rows, materialize(node_groups.where("links > 0")), ["embedding"], "inner"
    )
    rows = rows.select("vec_id").join(duplicates.drop("embedding"), "vec_id", "left")
    return _build_report(rows, zeroifnull("links"), ifnull("least_id", "vec_id"))


def _build_report(
    rows: DataFrame, num_links: Column, component_id: Column
) -> DataFrame:
    report = rows.select(
        "vec_id", num_links.alias("n_links"), component_id.alias("component_id")
    )
    return report.withColumn("kept", col("vec_id") == col("component_id"))


def _sample(nodes: DataFrame, total: int, max_nodes: int, seed: int) -> pa.Table:
    """Sample at most ``max_nodes`` nodes, selected and ordered by a hash of their ids."""
    id_hash = xxhash64("vec_id", lit(seed))
    return (
        nodes.where(pmod(id_hash, total) < 2 * max_nodes)
        .orderBy(id_hash)
        .limit(max_nodes)
        .toArrow()
    )


def _nearest_clusters(clusters: Clusters, count: int) -> Column:
    @arrow_udf("array<long>")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        cluster_ids = clusters.nearest(
            as_unit_vectors(embeddings), min(count, clusters.count)
        )
        return pa.array(list(cluster_ids), pa.list_(pa.int64()))

    return find_nearest("embedding")


def _explode_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``cluster``, with the node's first cluster as ``home``."""
    membership_cols = {"home": col("clusters")[0], "cluster": explode("clusters")}
    return nodes.withColumns(membership_cols).drop("clusters")


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count.

    Shards are small but compute-heavy, so Spark must not coalesce their partitions by size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _hash_shard_id(count: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count))


def _explode_shard_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
