"""Centrality, label propagation and community detection on ``src``, ``dst``, ``weight`` edges.

Each iteration is a join and an aggregation. State is materialized to the shared scratch folder
every few iterations to truncate lineage and make executor loss cheap. Edges are distinct pairs, so
even a high-degree node contributes no more rows to a join than there are nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from cellwake.functions.numbers import max_by_weights
from cellwake.operators.skew import fits_broadcast, lookup_join, estimate_size_in_bytes
from cellwake.workspace import materialize

_RANK_STEPS_PER_CHECK = 8
_LINK_BYTES_PER_TASK = 2**20


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, backward)), "weight")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` to within a relative ``tolerance``.

    Dangling nodes use the same distribution as random teleports, so the scores are proportional to
    the solution of ``mass = 1 + damping * inflow`` and no iteration needs a global sum. The largest
    change in mass during one iteration bounds the relative error of every mass.
    """
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    share = (damping * col("weight") / col("outflow")).alias("share")
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    links = materialize(
        lookup_join(edges, outflow, ["src"], "inner")
        .select(col("src").alias("node"), "dst", share)
        .union(nodes.select("node", "node", lit(0.0)))
    )
    # Dozens of iterations follow, so avoid cluster-wide shuffle parallelism for a small graph.
    num_tasks = estimate_size_in_bytes(links) // _LINK_BYTES_PER_TASK + 1
    links = broadcast(links) if fits_broadcast(links) else links
    dst_node = col("dst").alias("node")
    inflow = expr("1 + sum(mass * share) AS mass"), expr(
        "sum(change * share) AS change"
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        return (
            state.coalesce(num_tasks).join(links, "node").groupBy(dst_node).agg(*inflow)
        )

    initial_mass = lit(1 / (1 - damping))
    state = run_iteration(nodes.withColumns({"mass": initial_mass, "change": lit(0.0)}))
    state = state.withColumn("change", col("mass") - initial_mass)
    while True:
        for _ in range(_RANK_STEPS_PER_CHECK):
            state = run_iteration(state)
        state = materialize(state)
        max_change, total_mass = state.agg(
            F.max(F.abs("change")), F.sum("mass")
        ).first()
        # Normalizing by a total with the same relative error can double the error.
        if max_change is None or max_change <= tolerance / (2 + tolerance):
            return state.select("node", (col("mass") / total_mass).alias("score"))


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the ``label`` of each seed ``node`` along edges, one hop per ``step``.

    Each node permanently takes the label with the highest total weight among its labelled
    neighbours. Ties go to the smallest label. Seeds have step 0; unreachable nodes are omitted.
    """
    labelled = materialize(seeds.select("node", "label", lit(0).alias("step")))
    for step in count(1):
        # Neighbours of earlier nodes are already labelled, so only the frontier needs to vote.
        frontier = labelled.where(col("step") == step - 1).withColumnRenamed(
            "node", "src"
        )
        edges_to_unlabelled = edges.withColumnRenamed("dst", "node").join(
            labelled, "node", "left_anti"
        )
        newly_labelled = (
            edges_to_unlabelled.join(frontier, "src")
            .groupBy("node", "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("node")
            .agg(
                max_by_weights(col("label"), col("votes")).alias("label"),
                lit(step).alias("step"),
            )
        )
        labelled = materialize(labelled.unionByName(newly_labelled).hint("rebalance"))
        if labelled.where(col("step") == step).isEmpty():
            return labelled


def detect_communities(edges: DataFrame) -> DataFrame:
    """Deterministically cluster an undirected graph into high-modularity communities.

    Uses greedy modularity clustering (Clauset, Newman and Moore, 2004), applying all merges of a
    level at once. Each community picks the neighbour with the highest modularity gain, and the
    merged communities become the nodes of the next level, until modularity stops improving.
    ``edges`` must be materialized, contain both directions and have integer weights. Returns each
    ``node``'s ``community``.
    """
    graph = edges
    modularity, total_weight = _compute_modularity(graph)
    membership = _compute_node_strengths(graph).select(
        "node", col("node").alias("community")
    )
    while total_weight:
        merges = _find_best_merges(graph, total_weight)
        graph = materialize(_contract_graph(graph, merges))
        new_modularity, _ = _compute_modularity(graph)
        if new_modularity <= modularity:
            break
        modularity = new_modularity
        merged = lookup_join(
            membership, merges.toDF("community", "merged"), ["community"], "inner"
        )
        membership = materialize(
            merged.select("node", col("merged").alias("community"))
        )
    return membership


def _compute_node_strengths(graph: DataFrame) -> DataFrame:
    return graph.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength"),
        expr("sum(if(src = dst, weight, 0)) AS inside"),
    )


def _compute_modularity(graph: DataFrame) -> tuple[float, int | None]:
    """Return the modularity with each node as its own community, and the total edge weight."""
    exact_square = expr("CAST(strength AS DECIMAL(18)) * CAST(strength AS DECIMAL(18))")
    sums = F.sum("strength"), F.sum("inside"), F.sum(exact_square)
    total, internal_weight, sum_of_squares = (
        _compute_node_strengths(graph).agg(*sums).first()
    )
    return (
        internal_weight / total - int(sum_of_squares) / total**2 if total else 0.0
    ), total


def _find_best_merges(graph: DataFrame, total_weight: int) -> DataFrame:
    """Assign each ``node`` a ``group``: the smaller of its merge target and that target's target.

    Two nodes that target each other therefore share a group with every node that targets either of
    them. A node with no positive modularity gain targets itself.
    """
    strengths = _compute_node_strengths(graph).drop("inside")
    gain = col("weight") - col("own") * (col("other") / total_weight)
    candidate = when((col("src") != col("dst")) & (gain > 0), col("dst"))
    merge_targets = materialize(
        graph.join(strengths.toDF("dst", "other"), "dst")
        .join(strengths.toDF("src", "own"), "src")
        .groupBy("src")
        .agg(coalesce(max_by_weights(candidate, gain), "src").alias("pick"))
    )
    two_hop = lookup_join(
        merge_targets, merge_targets.toDF("pick", "onward"), ["pick"], "inner"
    )
    return materialize(
        two_hop.select("src", least("pick", "onward")).toDF("node", "group")
    )


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    """Contract each group into a single node. Edges within a group become a self-loop."""
    return (
        graph.join(merges.toDF("src", "src_group"), "src")
        .join(merges.toDF("dst", "dst_group"), "dst")
        .groupBy(col("src_group").alias("src"), col("dst_group").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )
