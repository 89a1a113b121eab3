"""Connected components by iterative graph contraction.

In each iteration, every task labels the components of its local edges, every node picks one of its
labels, and only edges between different labels are kept. Labels are chosen by a hash priority that
is reseeded each iteration, so the graph is expected to shrink by a constant factor and even a long
chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). A node produces one row per task regardless of its degree.
"""

from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from cellwake.operators.skew import lookup_join, estimate_size_in_bytes
from cellwake.sources.schemas import columns
from cellwake.workspace import materialize

# Arrow batches labelled at a time: half a million edges, regardless of partition size.
_BATCHES_PER_CHUNK = 50
_EDGE_BYTES_PER_TASK = 2**23
_MAX_TASKS = 2**30


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``src``, ``dst`` edges to a representative node, ``component``."""
    contractions = []
    for seed in count():
        local_roots = materialize(_local_components(edges, seed))
        best_root = min_by("root", struct(xxhash64("root", lit(seed)), "root"))
        assignments = materialize(
            local_roots.groupBy("node").agg(best_root.alias("component"))
        )
        contractions.append(assignments)
        relabelled = local_roots.join(assignments.toDF("node", "src"), "node")
        relabelled = lookup_join(
            relabelled, assignments.toDF("root", "dst"), ["root"], "inner"
        )
        edges = materialize(
            relabelled.where("src != dst").select("src", "dst").distinct()
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction, labels.toDF("component", "coarser"), ["component"]
        )
        component = coalesce("coarser", "component").alias("component")
        labels = materialize(resolved.select("node", component))
    return labels


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each task's edges with one edge from every node to its local component's ``root``."""

    # Nested functions are pickled by value, so workers don't need to import this package.
    def label_partition(batches):
        return map(label_chunk, batched(filter(len, batches), _BATCHES_PER_CHUNK))

    def label_chunk(batches):
        import numpy as np
        import pyarrow as pa

        src, dst, src_rank, dst_rank = pa.concat_batches(batches).columns
        encoded = pa.concat_arrays([src, dst]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate([src_rank, dst_rank])
        by_rank = np.argsort(ranks)
        nodes = encoded.dictionary.take(by_rank)
        endpoints = np.argsort(by_rank)[codes].reshape(2, -1)

        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            endpoints = root[endpoints]
        return pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    node_type = edges.schema["src"].dataType
    ranks = (
        xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    )
    # Coalesce small partitions: contraction is more effective with more edges per task.
    num_tasks = min(
        _MAX_TASKS, estimate_size_in_bytes(edges) // _EDGE_BYTES_PER_TASK + 1
    )
    ranked = edges.coalesce(num_tasks).select("src", "dst", *ranks)
    return ranked.mapInArrow(label_partition, columns(node=node_type, root=node_type))
