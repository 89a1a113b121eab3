"""Exact frequent phrase mining with Toivonen's sampling algorithm (VLDB 1996).

1. Mine a sample of the documents with a lowered threshold to generate candidate phrases.
2. In a full pass, count every phrase whose subphrases are all candidates. This covers the
   candidates and their negative border: the minimal phrases that were infrequent in the sample.
   The border covers every pair of candidate words, so it is tested on the fly, never enumerated.
3. A border phrase that turns out to be frequent is a miss, since no phrase containing it has been
   counted. Add the misses to the candidates and count only the newly eligible phrases, repeating
   until there are no misses. Each pass completes at least one more phrase length.

The candidate set grows with the corpus, so tasks receive it as a fixed-size Bloom filter. A false
positive only adds a candidate. Counts are keyed by phrase text, so neither sampling nor hash
collisions affect them. Counts are pre-aggregated per batch, which avoids hot keys in the shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from cellwake.llm.arrays import hash_ngrams, sizes_to_offsets
from cellwake.llm.batches import parse_arrow_schema, encode_utf8
from cellwake.llm.bloom import BloomFilter
from cellwake.llm.language import UNDETERMINED
from cellwake.llm.words import Words
from cellwake.operators.skew import get_shuffle_partitions
from cellwake.workspace import materialize

MIN_COUNT = 30
MAX_PHRASE_WORDS = 4
SAMPLE_SHARE = 0.125
FILTER_BYTES = 2**24

# Phrases never span these delimiters. Each is normalized to a standalone line feed token.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_BREAK = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS + b"\t", _SEGMENT_BREAK * len(_SEGMENT_DELIMITERS) + b" "
)

_SAMPLE_THRESHOLD_FACTOR = 0.8
_TEXT_BYTES_PER_BUCKET = 2**22
_BUCKETS_PER_TASK = 8
_TEXT_BYTES_PER_STRETCH = 2**20
_COUNTS_PER_MERGE = 2**20
_BLOCKS_SCHEMA = "lang binary, bucket long, phrases binary, counts array<int>"
_TOTALS = "lang binary, phrase binary, count long"


def find_frequent_phrases(
    docs: DataFrame,
    least: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    sample_fraction: float = SAMPLE_SHARE,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words with at least ``least`` hits in a ``lang``.

    ASCII letters are lowercased. Text is split into segments on line breaks and ``.,;:!?``, then
    into words on spaces and tabs. Phrases never span segments, and overlapping occurrences count.
    Returns ``lang``, ``phrase``, its length in ``words``, its ``count`` and the ``pass_no`` that
    counted it. The empty phrase matches at every word, so its count is the language's word count.

    Rows are not deduplicated, and only ``lang`` and ``text`` are read. A null language is treated
    as ``und`` and null text as empty. Long texts are processed in chunks of bounded size.
    ``sample_fraction`` and ``filter_bytes`` affect performance only, not the result.
    """
    spark = docs.sparkSession
    lang = encode_utf8(ifnull("lang", lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), encode_utf8("text").alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0

    def run_pass(
        counting_pass: _CountingPass, fraction: float, threshold: int
    ) -> DataFrame:
        buckets = max(
            get_shuffle_partitions(spark),
            int(total_bytes * fraction) // _TEXT_BYTES_PER_BUCKET,
        )
        return _count(texts.sample(fraction, seed=0), counting_pass, threshold, buckets)

    sample_threshold = max(1, round(_SAMPLE_THRESHOLD_FACTOR * least * sample_fraction))
    # Maximum-length phrases cannot be extended, so they are not needed as candidates.
    sample_phrases = materialize(
        run_pass(_CountingPass(max_words - 1), sample_fraction, sample_threshold)
    )
    previous_candidates = None
    candidates = BloomFilter.empty(spark, filter_bytes).extended(
        sample_phrases, _hash_phrases
    )
    pass_results = []
    while candidates is not previous_candidates:
        frequent = run_pass(
            _CountingPass(max_words, candidates, previous_candidates), 1.0, least
        )
        pass_results.append(
            materialize(frequent.withColumn("pass_no", lit(len(pass_results) + 1)))
        )
        extensible = pass_results[-1].where(col("words") < max_words)
        previous_candidates = candidates
        candidates = candidates.extended(extensible, _hash_phrases)
    string_casts = {name: col(name).cast("string") for name in ("lang", "phrase")}
    return reduce(DataFrame.union, pass_results).withColumns(string_casts)


@dataclass(frozen=True)
class _CountingPass:
    """A pass that counts phrases whose subphrases are all in the candidate filter ``proposals``.

    Without a filter, every phrase is eligible. Phrases already counted under the previous filter,
    ``earlier``, are skipped.
    """

    longest: int
    proposals: BloomFilter | None = None
    earlier: BloomFilter | None = None

    def tally(
        self, words: Words, lang: bytes
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """For each length, yield the distinct phrases ending in a chunk, with counts and hashes."""
        overlap = words.bounds[1]
        salted_hashes = words.hashes() ^ _salt(lang)
        is_word = np.frombuffer(words.joined, np.uint8)[words.starts[:-1]] != ord(
            _SEGMENT_BREAK
        )
        tokens = pc.split_pattern(pa.array([words.joined]), b" ").flatten()
        if self.earlier is None:
            yield pa.array([b""]), np.array([is_word[overlap:].sum()]), np.zeros(
                1, np.uint64
            )

        is_eligible = is_word
        already_counted = is_word & (self.earlier is not None)
        for length in range(1, self.longest + 1):
            hashes = hash_ngrams(salted_hashes, length)
            starts = np.flatnonzero(is_eligible & ~already_counted)
            starts = starts[starts + length > overlap]
            phrase_tokens = (tokens.take(starts + offset) for offset in range(length))
            phrases = pc.binary_join_element_wise(
                *phrase_tokens, b" "
            ).dictionary_encode()
            phrase_ids = phrases.indices.to_numpy()
            start_by_phrase = np.empty(len(phrases.dictionary), int)
            start_by_phrase[phrase_ids] = starts
            yield phrases.dictionary, np.bincount(phrase_ids), hashes[start_by_phrase]
            if length < self.longest:
                is_eligible = _extend_candidates(is_eligible, hashes, self.proposals)
                already_counted = _extend_candidates(
                    already_counted, hashes, self.earlier
                )


def _extend_candidates(
    is_eligible: np.ndarray, hashes: np.ndarray, candidates: BloomFilter | None
) -> np.ndarray:
    """Return a start-position mask of (n+1)-grams whose n-grams are both eligible candidates."""
    if candidates is not None:
        positions = np.flatnonzero(is_eligible)
        is_eligible = np.zeros_like(is_eligible)
        is_eligible[positions] = candidates.holds(hashes[positions])
    return is_eligible[:-1] & is_eligible[1:]


def _count(
    texts: DataFrame, counting_pass: _CountingPass, least: int, buckets: int
) -> DataFrame:
    """Run a counting pass and return the phrases with a count of ``least`` or more.

    Partial counts are packed into one block per bucket for the shuffle.
    """
    block_schema = parse_arrow_schema(_BLOCKS_SCHEMA)
    totals_schema = parse_arrow_schema(_TOTALS)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for words in _iter_word_chunks(
                    lang_texts.to_pylist(), counting_pass.longest
                ):
                    blocks = _pack_counts(
                        *zip(*counting_pass.tally(words, lang)), buckets
                    )
                    yield pa.record_batch(
                        [[lang] * len(blocks[0]), *blocks], schema=block_schema
                    )

    def aggregate_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts, pending_rows = [], 0
        for blocks in batches:
            if pending_rows > _COUNTS_PER_MERGE:
                parts, pending_rows = [_merge_counts(parts)], 0
            phrases = pc.split_pattern(blocks["phrases"], _SEGMENT_BREAK).flatten()
            counts = blocks["counts"].flatten().cast(pa.int64())
            parts.append(pa.table({"phrase": phrases, "count": counts}))
            pending_rows += len(counts)
        for frequent in (
            _merge_counts(parts).filter(pc.field("count") >= least).to_batches()
        ):
            langs = pa.repeat(key[0], len(frequent))
            yield pa.record_batch([langs, *frequent.columns], schema=totals_schema)

    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), buckets // _BUCKETS_PER_TASK
    )
    blocks = texts.mapInArrow(emit_partial_counts, _BLOCKS_SCHEMA).repartition(
        num_partitions, "lang", "bucket"
    )
    totals = blocks.groupBy("lang", "bucket").applyInArrow(aggregate_counts, _TOTALS)
    word_count_expr = "size(array_remove(split(string(phrase), ' '), '')) AS words"
    return totals.selectExpr("lang", "phrase", word_count_expr, "count")


def _iter_word_chunks(texts: list[bytes], overlap: int) -> Iterator[Words]:
    """Tokenize texts into bounded chunks, each prefixed with the preceding ``overlap`` tokens."""
    text = (
        _SEGMENT_BREAK.join(texts)
        .lower()
        .translate(_NORMALIZATION_TABLE)
        .replace(_SEGMENT_BREAK, b" \n ")
    )
    prefix, start = b"", 0
    while start < len(text):
        stop = text.find(b" ", start + _TEXT_BYTES_PER_STRETCH) + 1 or len(text)
        words = Words.of([prefix, text[start:stop]], b" ")
        yield words
        prefix = words.joined[words.starts[max(0, words.bounds[2] - overlap)] :]
        start = stop


def _pack_counts(phrases: tuple, counts: tuple, hashes: tuple, buckets: int) -> list:
    """Hash-partition partial counts and return each bucket's id, joined phrases and counts."""
    bucket_ids = (np.concatenate(hashes) % buckets).view(np.int64)
    sorted_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    order, (unique_buckets, sizes) = sorted_keys & 2**32 - 1, np.unique(
        sorted_keys >> 32, return_counts=True
    )
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    phrase_lists = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(phrases).take(order)
    )
    count_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate(counts)[order].astype(np.int32)
    )
    return [unique_buckets, pc.binary_join(phrase_lists, _SEGMENT_BREAK), count_lists]


def _merge_counts(parts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(parts).group_by("phrase", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(["phrase", "count"])


def _hash_phrases(rows: pa.RecordBatch) -> np.ndarray:
    """Hash non-empty phrases the same way as a counting pass. Row order is not preserved."""
    words = Words.of(rows["phrase"].to_pylist(), b" ")
    salts = np.array([_salt(lang) for lang in rows["lang"].to_pylist()], np.uint64)
    salted_hashes = words.hashes() ^ salts[words.owners]
    starts = words.bounds[:-1]
    lengths = range(1, words.counts.max(initial=1) + 1)
    return np.concatenate(
        [hash_ngrams(salted_hashes, n)[starts[words.counts == n]] for n in lengths]
    )


def _salt(lang: bytes) -> np.uint64:
    return np.uint64(zlib.crc32(lang))
