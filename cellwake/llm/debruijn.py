"""Deduplicate passages across documents by compacting a de Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to that of its last
k - 1, so a document is a walk through the graph.

1. Group edges by hash. Link each repeat of an edge to its source: the document and position of
   an earlier occurrence. Edges that occur only once are dropped.
2. Join the heads of the repeats to their tails to find branch nodes, where walks merge or
   diverge. Compact the repeated, nonbranching paths between those nodes into unitigs.
3. Compare the text of each unitig at its source with the text at each repeat. A mismatch
   indicates a hash collision, which is resolved by comparing the affected windows word for word.
"""

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from cellwake.llm.arrays import hash_ngrams, mix_bits, concat_ranges
from cellwake.llm.batches import map_text_batches, apply_text_udf
from cellwake.llm.blocks import pack_blocks, unpack_blocks
from cellwake.llm.corpus import deduplicate_by_id
from cellwake.llm.words import Words
from cellwake.operators.skew import salted_join, get_shuffle_partitions
from cellwake.workspace import materialize

WINDOW_WORDS = 13
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TEXT_BYTES_PER_BUCKET = 2**22
_BUCKETS_PER_TASK = 8
_TEXT_BYTES_PER_BATCH = 2**21
_LOCATION_FIELDS = [("doc_id", "<i8"), ("position", "<i4")]
_OCCURRENCE_DTYPE = np.dtype([("edge", "<u8"), *_LOCATION_FIELDS])
_REPEAT_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("source_id", "<i8"), ("source_position", "<i4")]
)
_SOURCE_COLUMNS = ["source_id", "source_position"]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and words are compared exactly. Windows are matched against
    the original input, and repeats within the first document to contain a window are kept.
    Returns one row per id with ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces. Null text has no words, and a very long text is loaded whole as its
    own batch. ``hash_bits`` affects performance only, never the result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    repeats = materialize(find_repeated_edges(docs, window, hash_bits))
    paths = materialize(
        _verify_paths(docs, materialize(compact_to_unitigs(repeats)), window)
    )

    copy_of = when(col("source_id") == col("doc_id"), col("source_position"))
    spans = paths.where("verified").select(
        "doc_id", "position", "edges", copy_of.alias("copy_of")
    )
    collisions = paths.where("NOT verified")
    if not collisions.isEmpty():
        spans = spans.unionByName(
            _resolve_hash_collisions(docs, collisions, window), allowMissingColumns=True
        )

    def remove_spans(texts, *span_cols):
        return zip(
            *(
                _cut(text, window, *doc_spans)
                for text, *doc_spans in zip(texts, *span_cols)
            )
        )

    docs_with_spans = docs.join(_group_paths_by_document(spans), "doc_id", "left")
    span_fields = ("paths.position", "paths.edges", "paths.copy_of")
    result = apply_text_udf(
        remove_spans, "n_words long, n_removed long, kept binary", "text", *span_fields
    )
    result = docs_with_spans.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
    return result.withColumn("kept", col("kept").cast("string"))


def find_repeated_edges(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return every repeat of an edge hash, with the location of an earlier occurrence.

    To avoid hot keys in the shuffle, each batch links its repeats locally and shuffles only the
    first occurrence of each edge by hash. Occurrences are packed into blocks for the shuffle.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def bucket_occurrences(texts, batch):
        occurrences = _extract_occurrences(texts, batch["doc_id"].to_numpy(), window)
        occurrences["edge"] >>= 64 - hash_bits
        first_seen, repeats = _link_repeats(occurrences)
        buckets, blocks = pack_blocks(first_seen, first_seen["edge"] % num_buckets)
        repeat_buckets, repeat_blocks = pack_blocks(
            repeats, mix_bits(repeats["doc_id"]) % num_buckets
        )
        is_linked = np.repeat([False, True], [len(blocks), len(repeat_blocks)])
        return (
            np.append(buckets, repeat_buckets),
            is_linked,
            pa.concat_arrays([blocks, repeat_blocks]),
        )

    def merge_bucket(table: pa.Table) -> pa.Table:
        is_linked = table["linked"].to_numpy()
        first_seen = unpack_blocks(table["block"].filter(~is_linked), _OCCURRENCE_DTYPE)
        edge_codes = _factorize_edges(first_seen["edge"])
        shared = first_seen[np.bincount(edge_codes)[edge_codes] > 1]
        _, repeats = _link_repeats(
            shared.take(np.lexsort((shared["position"], shared["doc_id"])))
        )
        repeats = np.concatenate(
            [repeats, unpack_blocks(table["block"].filter(is_linked), _REPEAT_DTYPE)]
        )
        return pa.table({name: repeats[name].copy() for name in _REPEAT_DTYPE.names})

    blocks = map_text_batches(
        docs.select("doc_id", "text"),
        bucket_occurrences,
        "bucket long, linked boolean, block binary",
        _TEXT_BYTES_PER_BATCH,
    )
    schema = "doc_id long, position int, source_id long, source_position int"
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        blocks.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, schema)
    )


def compact_to_unitigs(repeats: DataFrame) -> DataFrame:
    """Compact the output of ``find_repeated_edges`` into repeated unitigs of length ``edges``.

    A walk passes through a node of its source if the head of one repeat is the tail of the next.
    If either is missing, the walk enters or leaves the source there, making it a branch node.
    Unitigs have no internal branch nodes, so a repeat of the first edge repeats the whole unitig.
    """
    join_keys = ["doc_id", "position", *_SOURCE_COLUMNS]
    next_positions = {name: col(name) + 1 for name in ("position", "source_position")}
    heads = repeats.withColumns(next_positions | {"arrives": lit(True)})
    visits = heads.join(repeats.withColumn("departs", lit(True)), join_keys, "full")
    branches = (
        visits.where("arrives IS NULL OR departs IS NULL")
        .select(*_SOURCE_COLUMNS)
        .distinct()
    )
    source_window = Window.partitionBy("source_id").orderBy("source_position")
    num_edges = lead("source_position").over(source_window) - col("source_position")
    return salted_join(
        repeats, materialize(branches.withColumn("edges", num_edges)), _SOURCE_COLUMNS
    )


def _extract_occurrences(
    texts: list[bytes], doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the hash and location of every window, sorted by document and position."""
    words = Words.of(texts)
    order = np.argsort(doc_ids)
    counts = words.window_counts(window)[order]
    occurrences = np.empty(counts.sum(), _OCCURRENCE_DTYPE)
    occurrences["edge"] = hash_ngrams(words.hashes(), window)[
        concat_ranges(words.bounds[order], counts)
    ]
    occurrences["doc_id"] = np.repeat(doc_ids[order], counts)
    occurrences["position"] = concat_ranges(0, counts)
    return occurrences


def _link_repeats(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted occurrences into each edge's first occurrence and the repeats linked to it."""
    edge_codes = _factorize_edges(occurrences["edge"])
    is_first = np.diff(np.maximum.accumulate(edge_codes), prepend=-1) > 0
    first_seen = occurrences.compress(is_first)
    repeats = occurrences.compress(~is_first)
    sources = first_seen.take(edge_codes[~is_first])
    locations = [
        records[name]
        for records in (repeats, sources)
        for name in ("doc_id", "position")
    ]
    return first_seen, np.rec.fromarrays(locations, _REPEAT_DTYPE)


def _factorize_edges(edges: np.ndarray) -> np.ndarray:
    return pa.array(edges.copy()).dictionary_encode().indices.to_numpy()


def _group_paths_by_document(paths: DataFrame) -> DataFrame:
    """Collect each document's ``paths`` into an array, which has at most two entries per word."""
    path = struct(*paths.drop("doc_id").columns)
    return paths.groupBy("doc_id").agg(collect_list(path).alias("paths"))


def _verify_paths(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Add ``verified``: whether a path's text has the same SHA-256 as the text at its source."""

    def hash_paths(texts, batch):
        path_lists = batch["paths"]
        paths = path_lists.flatten()
        doc_indices = path_lists.value_parent_indices().to_numpy()
        words = Words.of(texts)
        starts = words.bounds[doc_indices] + paths.field("position").to_numpy()
        stops = starts + paths.field("edges").to_numpy() + window - 1
        digests = [
            hashlib.sha256(text).digest() for text in map(words.spell, starts, stops)
        ]
        return batch["doc_id"].take(doc_indices), paths, digests

    paths = paths.select("doc_id", "position", *_SOURCE_COLUMNS, "edges")
    sources = (
        paths.select(*_SOURCE_COLUMNS, "edges").distinct().select(*_SOURCE_COLUMNS, "*")
    )
    paths_by_doc = _group_paths_by_document(paths.union(sources))
    path_type = paths_by_doc.schema["paths"].dataType.elementType.simpleString()
    schema = f"doc_id long, path {path_type}, digest binary"
    hashed = map_text_batches(paths_by_doc.join(docs, "doc_id"), hash_paths, schema)
    hashed = materialize(hashed.select("doc_id", "path.*", "digest"))

    is_source = expr("doc_id = source_id AND position = source_position")
    source_digests = hashed.where(is_source).select(
        *_SOURCE_COLUMNS, col("digest").alias("original")
    )
    joined = salted_join(hashed.where(~is_source), source_digests, _SOURCE_COLUMNS)
    return joined.select(*paths.columns, expr("digest = original AS verified"))


def _resolve_hash_collisions(
    docs: DataFrame, collisions: DataFrame, window: int
) -> DataFrame:
    """Find exact repeats, across the corpus, of the windows in paths that failed verification."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - window + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window), " ")
        )

    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    tokenized = docs.select("doc_id", words.alias("words")).where(
        size("words") >= window
    )
    windows = tokenized.select(
        "doc_id", posexplode(build_ngrams(tokenized["words"])).alias("position", "edge")
    )
    positions = expr("explode(sequence(position, position + edges - 1)) AS position")
    candidates = windows.join(
        collisions.select("doc_id", positions), ["doc_id", "position"], "left_semi"
    )
    candidates = materialize(candidates.select("edge").distinct())
    occurrences = materialize(salted_join(windows, candidates, ["edge"], "left_semi"))
    sources = occurrences.groupBy("edge").agg(F.min("doc_id").alias("source_id"))
    repeats = salted_join(occurrences, sources, ["edge"]).where("source_id < doc_id")
    return repeats.select("doc_id", "position", lit(1).alias("edges"))


def _cut(
    text: bytes,
    window: int,
    positions: list | None,
    edge_counts: list | None,
    source_positions: list | None,
) -> tuple[int, int, bytes]:
    """Remove repeated paths and return the word count, removed word count and remaining text.

    A path that repeats an earlier position in the same text is removed only where the windows at
    that position are also removed.
    """
    words = text.split()
    if not positions:
        return len(words), 0, b" ".join(words)
    is_repeated = np.zeros(len(words), bool)
    source_indices = np.arange(len(words))
    for position, num_edges, source_position in zip(
        positions, edge_counts, source_positions
    ):
        if source_position is None:
            is_repeated[position : position + num_edges] = True
        else:
            source_indices[position : position + num_edges] += (
                source_position - position
            )
    coverage = np.convolve(is_repeated[source_indices], np.ones(window))[: len(words)]
    remaining_words = list(compress(words, (coverage == 0).tolist()))
    return len(words), len(words) - len(remaining_words), b" ".join(remaining_words)
