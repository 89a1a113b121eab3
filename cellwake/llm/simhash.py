"""Group near-duplicate documents using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. Each task therefore computes distances to a set of pivots,
prunes pairs whose lower bound exceeds the threshold, and verifies the remaining candidates.

To distribute the work, distinct fingerprints are first partitioned into cells of bounded size. The
varying bits of an oversized cell are split into ``max_distance + 1`` blocks, so a matching pair
agrees on at least one block and shares a child cell. Exact duplicates share one fingerprint.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
    pmod,
)

from cellwake.llm.arrays import mix_bits, concat_ranges, iter_batch_slices
from cellwake.llm.batches import apply_text_udf
from cellwake.llm.corpus import deduplicate_by_id, exclude_documents
from cellwake.llm.words import Words
from cellwake.operators.components import connected_components
from cellwake.operators.skew import salted_join, get_shuffle_partitions
from cellwake.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 1024
NUM_PIVOTS = 32

_SHINGLE_SEED = 42
_SHINGLES_PER_STEP = 2**16
_FINGERPRINTS_PER_TABLE = 2**16
_PAIRS_PER_STEP = 2**18


def compute_simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of word shingles.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_size`` words forms one shingle; a null text or one without words hashes to zero.
    A very long text is held entirely in memory as its own batch.
    """

    def hash_batch(texts):
        words = Words.of([text.lower() for text in texts])
        counts = np.maximum(words.window_counts(shingle_size), words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        doc_indices = np.repeat(np.arange(len(texts)), counts)
        stops = np.minimum(starts + shingle_size, words.bounds[doc_indices + 1])
        hashes = _hash_slices(
            words.joined, words.starts[starts], words.starts[stops] - 1
        )
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        votes = [
            np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return [np.packbits(2 * np.hstack(votes) > counts[:, None]).view(np.int64)]

    return apply_text_udf(hash_batch, "bits long", text)["bits"]


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, including
    texts without words. Each connected component is labelled with its smallest ``doc_id``.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints = materialize(
        docs.select(
            "doc_id", compute_simhash("text", shingle_size).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance)


def remove_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged."""
    docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(docs, shingle_size, max_distance)
    return exclude_documents(
        docs, materialize(groups.where("doc_id != component_id").select("doc_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    ``cell_size`` limits how many fingerprints are searched together; it never affects the result.
    """
    min_ids = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _build_edges(
        min_ids.select("fingerprint"), max_distance, max(cell_size, 2**max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = min_ids.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", ifnull("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, labelled, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""
    # Materialize so that Spark does not plan a nested loop join on the constant cell key.
    members = materialize(fingerprints.withColumn("cell", lit(0).cast("long")))
    completed, total_rows = members.limit(0), 0
    while True:
        total_rows += members.count()
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cells = members.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = cells.where(col("size") > cell_size)
        oversized = materialize(
            oversized.select(
                "cell", _build_block_masks(max_distance + 1).alias("blocks")
            )
        )
        if oversized.isEmpty():
            break
        joined = salted_join(members, oversized, ["cell"], "left")
        completed = completed.unionByName(joined.where("blocks IS NULL").drop("blocks"))
        exploded = joined.withColumn("block", explode("blocks"))
        child_cell = expr("xxhash64(cell, block, fingerprint & block) AS cell")
        members = materialize(exploded.select("fingerprint", child_cell))

    def find_local_edges(rows: pa.Table) -> pa.Table:
        fingerprints = rows["fingerprint"].to_numpy()
        roots = fingerprints[
            _search_cells(rows["cell"].to_numpy(), fingerprints, max_distance)
        ]
        return pa.table({"src": fingerprints, "dst": roots}).filter(
            fingerprints != roots
        )

    num_tables = max(
        4 * get_shuffle_partitions(members.sparkSession),
        total_rows // _FINGERPRINTS_PER_TABLE,
    )
    completed = completed.unionByName(members).withColumn(
        "table", pmod("cell", num_tables)
    )
    return materialize(
        completed.groupBy("table").applyInArrow(find_local_edges, "src long, dst long")
    )


def _build_block_masks(num_blocks: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``num_blocks`` masks."""
    return expr(f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                (bit, turn) -> turn % {num_blocks} = block),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")


def _search_cells(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link pairs within ``max_distance`` in each cell and return each row's component root index.

    Rows are sorted by cell and first pivot distance, so each row's candidates directly follow it.
    """
    bits = fingerprints.view(np.uint64)
    pivot_table = np.array(
        [np.bitwise_count(bits ^ pivot) for pivot in mix_bits(np.arange(NUM_PIVOTS))],
        np.int8,
    )
    keys = np.unique(cells, return_inverse=True)[1] * 256 + pivot_table[0]
    order = np.argsort(keys)
    keys, bits, pivot_table = keys[order], bits[order], pivot_table.take(order, axis=1)

    rows = np.arange(len(keys))
    roots = np.arange(len(keys))
    candidate_counts = np.searchsorted(keys, keys + max_distance, "right") - rows - 1
    for batch in iter_batch_slices(candidate_counts, _PAIRS_PER_STEP):
        left = np.repeat(rows[batch], candidate_counts[batch])
        right = concat_ranges(rows[batch] + 1, candidate_counts[batch])
        for distances in pivot_table[1:]:
            within_bound = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
            left = left[within_bound]
            right = right[within_bound]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, np.stack([left[is_match], right[is_match]]))
    return order[roots][np.argsort(order)]


def _union_components(parent: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair, with full path compression."""
    while (pairs := parent[pairs[:, parent[pairs[0]] != parent[pairs[1]]]]).size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        batch = slice(offset, offset + _SHINGLES_PER_STEP)
        bounds = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes[batch] = [
            digest(data[start:stop], _SHINGLE_SEED) for start, stop in bounds
        ]
    return hashes
