"""Detect benchmark contamination in training documents by winnowing.

Each window of words is fingerprinted by the minimum hash of its n-grams. The fingerprint depends
only on the window, so a document and a benchmark item that share a window are guaranteed to share
a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Training and benchmark
fingerprints are joined, and each match is expanded to the full windows that selected it, which are
compared word for word. Fingerprint rows include those words, so documents are never shuffled.
Each match is a single row, regardless of how many items contain its window; item ids are looked
up per document at the end.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    ifnull,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    split,
    to_json,
    unhex,
)

from cellwake.llm.arrays import hash_ngrams, select_minimizers, concat_ranges
from cellwake.llm.batches import apply_text_udf
from cellwake.llm.corpus import deduplicate_by_id, exclude_documents
from cellwake.llm.words import Words
from cellwake.operators.skew import salted_join
from cellwake.workspace import materialize

WINDOW_WORDS = 13
NGRAM_WORDS = 8
WORDS_PER_HIT = 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The fingerprint bitmap is fixed at 2 MB. A larger benchmark only raises its false positive rate.
_SIEVE_BITS = 2**24

_WINNOWED_SCHEMA = """n_words long,
    prints array<struct<fingerprint: long, width: int, start: long, context: string>>"""


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Measure how much of each document is covered by windows found in benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Null text
    has no words. An item with fewer words than ``window`` is treated as a single window.

    Returns one row per id with ``doc_id``, ``n_words``, ``n_hit``, the sorted distinct matching
    ``item_ids``, and ``contaminated``: whether at least one word in ``words_per_hit`` is covered.
    Items with a null id count towards ``n_hit`` but are not listed. A very long text is loaded
    whole as its own batch.
    """
    benchmark_fingerprints = _build_benchmark_fingerprints(benchmark, window)
    widths = [
        row.width for row in benchmark_fingerprints.select("width").distinct().collect()
    ]
    winnowed = _winnow(
        widths, _broadcast_fingerprint_filter(benchmark_fingerprints)
    ).alias("winnowed")
    winnowed_docs = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", winnowed
    )
    winnowed_docs = materialize(winnowed_docs.select("doc_id", "winnowed.*"))

    join_keys = ["fingerprint", "width"]
    doc_fingerprints = winnowed_docs.select("doc_id", inline("prints"))
    candidates = salted_join(
        doc_fingerprints,
        benchmark_fingerprints.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    benchmark_windows = _build_benchmark_windows(benchmark_fingerprints)
    matches = salted_join(
        _expand_to_windows(candidates),
        benchmark_windows.drop("item_ids"),
        ["fingerprint", "words"],
    )

    stop = col("start") + col("width")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_coverage = matches.withColumn(
        "fresh", greatest(stop - greatest("start", prev_max_stop), lit(0))
    )
    item_set_hits = materialize(
        new_coverage.groupBy("doc_id", "item_set").agg(F.sum("fresh").alias("fresh"))
    )
    doc_hits = item_set_hits.groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    item_set_members = benchmark_windows.select(
        "item_set", explode("item_ids").alias("item_id")
    ).distinct()
    matched_items = (
        salted_join(item_set_hits, item_set_members, ["item_set"])
        .groupBy("doc_id")
        .agg(_collect_item_ids())
    )

    report = (
        winnowed_docs.select("doc_id", "n_words")
        .join(doc_hits, "doc_id", "left")
        .fillna(0, "n_hit")
    )
    is_contaminated = (col("n_hit") > 0) & (
        words_per_hit * col("n_hit") >= col("n_words")
    )
    return report.join(matched_items, "doc_id", "left").withColumns(
        {"item_ids": ifnull("item_ids", array()), "contaminated": is_contaminated}
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``measure_contamination``."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = (
        measure_contamination(docs, benchmark).where("contaminated").select("doc_id")
    )
    return exclude_documents(docs, materialize(contaminated_ids))


def _build_benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Materialize each item's fingerprints, capping the window width at the item's word count."""

    def winnow(texts):
        words = _tokenize(texts)
        hashes = words.hashes()
        item_widths = np.minimum(words.counts, window)
        fingerprints = [[] for _ in texts]
        for width in np.unique(item_widths[item_widths > 0]).tolist():
            window_counts = words.window_counts(width) * (item_widths == width)
            _add_fingerprints(fingerprints, words, hashes, width, window_counts, None)
        return words.counts, fingerprints

    items = benchmark.select(
        "item_id", apply_text_udf(winnow, _WINNOWED_SCHEMA, "text").alias("winnowed")
    )
    return materialize(items.select("item_id", inline("winnowed.prints")))


def _build_benchmark_windows(fingerprints: DataFrame) -> DataFrame:
    """Materialize each distinct window with its ``item_ids`` and their digest, ``item_set``."""
    windows = (
        _expand_to_windows(fingerprints)
        .groupBy("fingerprint", "words")
        .agg(_collect_item_ids())
    )
    return materialize(
        windows.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256)))
    )


def _collect_item_ids() -> Column:
    return sort_array(collect_set("item_id")).alias("item_ids")


def _broadcast_fingerprint_filter(fingerprints: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap with a bit set for each benchmark fingerprint."""
    bits = fingerprints.select(
        pmod("fingerprint", _SIEVE_BITS).cast("int").alias("bit")
    )
    bitmasks = bits.groupBy(expr("bit div 64")).agg(
        expr("bit_or(shiftleft(1L, bit % 64))")
    )
    bitmap = np.zeros(_SIEVE_BITS // 64, np.int64)
    for index, bitmask in bitmasks.collect():
        bitmap[index] = bitmask
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _winnow(widths: list[int], bitmap: Broadcast) -> Column:
    """Compute each document's word count and the fingerprints that pass the bitmap filter."""

    def winnow(texts):
        words = _tokenize(texts)
        hashes = words.hashes()
        fingerprints = [[] for _ in texts]
        for width in widths:
            _add_fingerprints(
                fingerprints,
                words,
                hashes,
                width,
                words.window_counts(width),
                bitmap.value,
            )
        return words.counts, fingerprints

    return apply_text_udf(winnow, _WINNOWED_SCHEMA, "text")


def _tokenize(texts: list[bytes]) -> Words:
    return Words.of([text.lower() for text in texts], _SEPARATORS)


def _add_fingerprints(
    fingerprints: list[list],
    words: Words,
    hashes: np.ndarray,
    width: int,
    window_counts: np.ndarray,
    bitmap: np.ndarray | None,
) -> None:
    """Append to each text's list the fingerprints of its first ``window_counts`` windows."""
    ngram_size = min(width, NGRAM_WORDS)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    minimizers, first, last = select_minimizers(
        ngram_hashes,
        width - ngram_size + 1,
        concat_ranges(words.bounds[:-1], window_counts),
    )
    candidates = np.column_stack([ngram_hashes[minimizers].view(np.int64), first, last])
    if bitmap is not None:
        bit = candidates[:, 0] % _SIEVE_BITS
        candidates = candidates[(bitmap[bit // 64] >> bit % 64) % 2 == 1]
    text_indices = np.searchsorted(words.bounds, candidates[:, 1], "right") - 1
    for text_index, (fingerprint, first, last) in zip(
        text_indices, candidates.tolist()
    ):
        # Latin-1 maps each byte to a distinct character, so even invalid UTF-8 compares exactly.
        context = words.spell(first, last + width).decode("latin-1")
        fingerprints[text_index].append(
            (fingerprint, width, first - words.bounds[text_index], context)
        )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, with ``start`` and ``words``."""
    windows = expr(
        """posexplode(transform(
            sequence(1, size(context) - width + 1),
            first -> array_join(slice(context, first, width), ' '))) AS (shift, words)"""
    )
    exploded = fingerprints.withColumn("context", split("context", " ")).select(
        "*", windows
    )
    return exploded.withColumn("start", expr("start + shift")).drop("context", "shift")
