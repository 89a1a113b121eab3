"""Per-shard proximity graph with robust pruning and range search.

Both algorithms follow Subramanya et al., "DiskANN", 2019, and operate on unit vectors. Each step is
vectorised across nodes or across a tile of queries.
"""

from dataclasses import dataclass

import numpy as np

from cellwake.llm.arrays import label_components, iter_batch_slices

MAX_DEGREE = 24
ALPHA = 1.2

_NODES_PER_TILE = 64
_VALUES_PER_STEP = 2**17
# Cost penalty that exceeds any squared distance between unit vectors.
_DEFERRED = np.float32(8)


def robust_prune(
    unit_vectors: np.ndarray, degree: int = MAX_DEGREE, alpha: float = ALPHA
) -> np.ndarray:
    """Return up to ``degree`` outgoing edges per node as a (2, n) array of sources and targets.

    Each node repeatedly selects its nearest remaining candidate. Candidates closer to a selected
    neighbour than to the node are deferred until no others remain, and those ``alpha`` times closer
    are pruned. This preserves long-range edges in all directions, even inside a dense cluster.
    """
    unit_vectors = unit_vectors.astype(np.float32)
    sq_dists = np.maximum(2 - 2 * unit_vectors @ unit_vectors.T, 0)
    edges = []
    for offset in range(0, len(unit_vectors), _NODES_PER_TILE):
        tile_dists = sq_dists[offset : offset + _NODES_PER_TILE]
        rows = np.arange(len(tile_dists))
        prune_threshold = tile_dists / np.float32(alpha**2)
        dist_to_selected = np.full_like(tile_dists, np.inf)
        cost = tile_dists.copy()
        dist_to_selected[rows, offset + rows], cost[rows, offset + rows] = (
            0,
            2 * _DEFERRED,
        )
        for _ in range(degree):
            selected = cost.argmin(axis=1)
            edges.append(
                np.stack([offset + rows, selected])[
                    :, cost[rows, selected] < 2 * _DEFERRED
                ]
            )
            np.minimum(dist_to_selected, sq_dists[selected], out=dist_to_selected)
            dist_to_selected[rows, selected] = 0
            penalty = (dist_to_selected <= tile_dists).view(np.uint8) + (
                dist_to_selected <= prune_threshold
            )
            cost = tile_dists + _DEFERRED * penalty
    return np.hstack(edges)


@dataclass(frozen=True)
class Graph:
    """Proximity graph over unit vectors, with neighbours and entry nodes stored as bitsets."""

    units: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, edges: np.ndarray) -> "Graph":
        """Build an undirected graph with entry nodes at the medoid and in each other component."""
        num_nodes = len(unit_vectors)
        medoid = (unit_vectors @ unit_vectors.sum(axis=0)).argmax()
        components = label_components(num_nodes, edges)
        entries = np.append(np.setdiff1d(components, components[medoid]), medoid)
        neighbours = pack_bitsets(
            *np.hstack([edges, edges[::-1]]), (num_nodes, num_nodes)
        )
        return cls(
            unit_vectors.astype(np.float32),
            neighbours,
            pack_bitsets(0, entries, (1, num_nodes)),
        )

    def range_search(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> np.ndarray:
        """Return a (2, n) array of query and node indices found with cosine >= ``min_similarity``.

        Each search greedily expands its best unexpanded node while that node ranks among the top
        ``beam`` so far. Nodes within range are expanded immediately and each widen the beam by one,
        so the number of matches per query is unbounded. Similarities use single precision.
        """
        queries, active = queries.astype(np.float32), np.arange(len(queries))
        frontier = np.full((len(queries), len(self.units)), -np.inf, np.float32)
        beam_scores = np.full(
            (len(queries), min(beam, len(self.units))), -np.inf, np.float32
        )
        visited = np.zeros((len(queries), self.entries.shape[1]), np.uint64)
        reached, matches = self.entries, []
        while len(active):
            row, node = unpack_bitsets(reached & ~visited[active])
            visited[active] |= reached
            candidates = np.stack([active[row], node])
            similarities = paired_dot_products(queries, self.units, candidates)
            matches.append(candidates[:, similarities >= min_similarity])
            frontier[*candidates] = np.where(
                similarities >= min_similarity, -np.inf, similarities
            )

            best = frontier[active].argmax(axis=1)
            worst = beam_scores[active].argmin(axis=1)
            should_expand = frontier[active, best] > beam_scores[active, worst]
            to_expand = np.stack([active, best])[:, should_expand]
            beam_scores[to_expand[0], worst[should_expand]] = frontier[*to_expand]
            frontier[*to_expand] = -np.inf
            active, reached = union_bitsets(
                self.neighbours, np.hstack([matches[-1], to_expand])
            )
        return np.hstack(matches)


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[i]`` and ``right[j]`` for each index pair ``(i, j)``."""
    products = np.empty(pairs.shape[1], left.dtype)
    for batch in iter_batch_slices(
        np.full(len(products), left.shape[1]), _VALUES_PER_STEP
    ):
        products[batch] = np.einsum(
            "ij,ij->i", left[pairs[0, batch]], right[pairs[1, batch]]
        )
    return products


def pack_bitsets(
    rows: np.ndarray | int, items: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Pack each row's items into a bitset of 64-bit words."""
    flags = np.zeros((shape[0], -(-shape[1] // 64) * 64), bool)
    flags[rows, items] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and item indices encoded by ``pack_bitsets``."""
    flags = np.unpackbits(bitsets.view(np.uint8)).view(bool)
    return np.divmod(np.flatnonzero(flags), 64 * bitsets.shape[1])


def union_bitsets(
    bitsets: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group (key, bitset index) pairs by key and return the keys with their bitset unions."""
    keys, indices = pairs[:, np.argsort(pairs[0], kind="stable")]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.bitwise_or.reduceat(bitsets[indices], starts)
