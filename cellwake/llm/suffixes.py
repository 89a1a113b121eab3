"""Exact substring deduplication using a distributed sparse suffix array.

Follows Lee et al., "Deduplicating training data makes language models better", 2022.

1. Each window of the minimum length selects a content-defined anchor (a minimizer): the position
   whose short prefix has the smallest hash. Equal windows select the same offset, so only suffixes
   at anchors need sorting. Each suffix carries the left and right context that its windows cover.
   A suffix with a unique prefix cannot match and is dropped before the shuffle.
2. Suffixes are range-partitioned by sampled splitters. Ties are broken by position, so even equal
   suffixes spread over many buckets. Each task sorts its bucket with multikey quicksort and extends
   the common prefixes it finds to the left.
3. A match across two buckets also matches the splitters between them. Suffixes are therefore
   compared with their bucket's boundaries, and those that match one are truncated to the common
   prefix and re-sorted by their left context. This repeats until no match crosses a boundary.

When first occurrences are kept, a suffix is only compared with earlier ones.

A passage of many short words can fall below the minimum length in bytes. To detect these too, the
same suffix array is built over texts in which every word is encoded as a fixed-width code.

Full texts are shuffled only once, into buckets by id. Each step's results are attached to them
with a co-located join.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lag,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cellwake.llm.arrays import (
    sliding_uint64,
    hash_ngrams,
    select_minimizers,
    mix_bits,
    sizes_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from cellwake.llm.batches import (
    parse_arrow_schema,
    map_text_batches,
    apply_text_udf,
    rows_to_columns,
    encode_utf8,
)
from cellwake.llm.corpus import deduplicate_by_id
from cellwake.llm.multikey import Strings
from cellwake.llm.words import WHITE_SPACE, Words
from cellwake.operators.colocation import colocated_join, materialize_bucketed
from cellwake.workspace import keeping_only_result, materialize

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SUFFIXES_PER_BUCKET = 16_384

# Splitters are broadcast. Above this limit, each range is sharded by prefix hash instead.
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 32
_SLICE_BYTES = 2**17
_CODE_BYTES = 6
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE))
_INNER_WORDS_PATTERN = re.compile(rb"\S*+\s(.*)\s", re.DOTALL)

# A row is either a repeated span [start, stop) or a candidate suffix at start that awaits sorting.
_MATCHES_SCHEMA = "doc_id long, start long, stop long, suffix binary, behind binary"
_MATCH_COLUMN_COUNT = 5


@keeping_only_result
def repeated_spans(
    docs: DataFrame,
    least_bytes: int = MIN_REPEAT_BYTES,
    bucket_size: int = SUFFIXES_PER_BUCKET,
    keep_first: bool = False,
) -> DataFrame:
    """Find the maximal UTF-8 byte spans covered by repeated substrings of ``least_bytes`` bytes.

    All occurrences count, including overlapping ones and those within a single document. Matches
    never cross document boundaries, and ids must be unique. Returns ``doc_id``, ``start`` and the
    exclusive ``stop``. ``bucket_size`` is the approximate number of suffixes a task holds at once
    and does not affect the result. With ``keep_first``, each substring's first occurrence by id and
    position is excluded.
    """
    matcher = _Matcher.of_bytes(least_bytes, keep_first)
    return _search_repeats(
        _bucket_documents(docs.select("doc_id", "text")), matcher, bucket_size
    )


@keeping_only_result
def repeated_passages(
    docs: DataFrame,
    least_words: int = MIN_REPEAT_WORDS,
    bucket_size: int = SUFFIXES_PER_BUCKET,
    keep_first: bool = False,
) -> DataFrame:
    """Like ``repeated_spans``, but match sequences of ``least_words`` words, ignoring spacing.

    Words are delimited by ASCII whitespace and compared by their 48-bit hashes. Spans are still
    byte offsets into the text, aligned to word boundaries.
    """
    matcher = _Matcher.of_words(least_words, keep_first)
    return _search_repeats(
        _bucket_documents(docs.select("doc_id", "text")), matcher, bucket_size
    )


def strip_repeated_spans(
    docs: DataFrame,
    least_bytes: int = MIN_REPEAT_BYTES,
    bucket_size: int = SUFFIXES_PER_BUCKET,
    least_words: int | None = None,
) -> DataFrame:
    """Deduplicate by id and remove the ``repeated_spans``. Null text is treated as empty.

    Returns ``doc_id``, the full row as ``document``, its sorted ``spans``, and the byte segments
    left before, between and after them as ``pieces``. With ``least_words``, ``wider_spans`` lists
    the spans that would be removed if ``repeated_passages`` were included too.
    """

    def split_around_spans(texts, starts, stops):
        bounds = (
            zip([0, *doc_stops], [*doc_starts, None])
            for doc_starts, doc_stops in zip(starts, stops)
        )
        return [
            [
                [text[slice(*piece)] for piece in doc_bounds]
                for text, doc_bounds in zip(texts, bounds)
            ]
        ]

    bucketed_docs = _bucket_documents(deduplicate_by_id(docs))
    spans = _search_repeats(bucketed_docs, _Matcher.of_bytes(least_bytes), bucket_size)
    spans_by_doc = _group_spans_by_document(spans)
    if least_words is not None:
        wider_spans = _merge(
            spans.union(
                _search_repeats(
                    bucketed_docs, _Matcher.of_words(least_words), bucket_size
                )
            )
        )
        spans_by_doc = (
            _group_spans_by_document(wider_spans)
            .toDF("doc_id", "wider_spans")
            .join(spans_by_doc, "doc_id", "left")
        )
    joined = colocated_join(bucketed_docs, spans_by_doc, "doc_id", "left")
    joined = joined.withColumns(
        {name: ifnull(name, array()) for name in spans_by_doc.columns[1:]}
    )
    pieces = apply_text_udf(
        split_around_spans,
        "pieces array<binary>",
        "document.text",
        "spans.start",
        "spans.stop",
    )
    return joined.withColumn("pieces", pieces["pieces"])


def remove_repeated_text(
    docs: DataFrame, least_bytes: int = MIN_REPEAT_BYTES, least_words: int | None = None
) -> DataFrame:
    """Deduplicate by id, remove words that repeat earlier text, and update ``n_chars`` if present.

    The first occurrence of each long substring, or passage of ``least_words`` words, is kept. In
    later ones, the words fully inside the repeat are replaced by a newline, so words are never
    split or joined. Documents that lose all their words are dropped, but null and empty texts are
    kept. Texts of any length are searched in full, one slice at a time.
    """

    def remove_spans(texts, spans):
        return [list(map(_remove_words_in_spans, texts, spans))]

    bucketed_docs = _bucket_documents(deduplicate_by_id(docs))
    spans = _search_repeats(
        bucketed_docs, _Matcher.of_bytes(least_bytes, keep_first=True)
    )
    if least_words is not None:
        passages = _search_repeats(
            bucketed_docs, _Matcher.of_words(least_words, keep_first=True)
        )
        spans = _merge(spans.union(passages))
    joined = colocated_join(
        bucketed_docs, _group_spans_by_document(spans), "doc_id", "left"
    )
    text_to_clean = when(isnotnull("spans"), col("document.text"))
    text = apply_text_udf(remove_spans, "text binary", text_to_clean, "spans")[
        "text"
    ].cast("string")
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    output_doc = when(isnull("text"), col("document")).when(
        expr("text != ''"), updated_doc
    )
    return joined.withColumn("text", text).select(
        inline(array_compact(array(output_doc)))
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for finding repeats of ``length`` bytes from ``lead``-byte anchors."""

    length: int
    keep_first: bool
    in_codes: bool = False

    @classmethod
    def of_bytes(cls, least_bytes: int, keep_first: bool = False) -> "_Matcher":
        """Create a matcher over raw text bytes."""
        if least_bytes < 8:
            raise ValueError("least_bytes must be at least 8")
        return cls(least_bytes, keep_first)

    @classmethod
    def of_words(cls, least_words: int, keep_first: bool = False) -> "_Matcher":
        """Create a matcher over fixed-width word codes."""
        if least_words < 2:
            raise ValueError("least_words must be at least 2")
        return cls(least_words * _CODE_BYTES, keep_first, in_codes=True)

    @cached_property
    def lead(self) -> int:
        """The number of leading bytes hashed for each suffix."""
        return 8 * max(1, min(8, self.length // 48))

    def anchors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, text index and (context start, anchor, context stop) offsets."""
        offsets = sizes_to_offsets([len(text) for text in texts])
        hashes = hash_ngrams(
            mix_bits(sliding_uint64(b"".join(texts))), self.lead // 8, stride=8
        )
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(0, np.diff(offsets) - self.length + 1)
        )
        minimizers, first, last = select_minimizers(
            hashes, self.length - self.lead + 1, window_starts
        )
        text_indices = np.searchsorted(offsets, minimizers, "right") - 1
        positions = (
            np.column_stack([first, minimizers, last + self.length])
            - offsets[text_indices, None]
        )
        return hashes[minimizers].view(np.int64), text_indices, positions

    def suffixes(
        self, texts: list[bytes], batch: pa.RecordBatch, slice_offset: int
    ) -> list:
        """Emit distinct suffixes at anchors not listed in ``lone``, and spans for exact duplicates."""
        hashes, text_indices, positions = self.anchors(texts)
        singletons = np.sort(batch["lone"].flatten().to_numpy(), kind="stable")
        is_repeated = np.searchsorted(singletons, hashes) == np.searchsorted(
            singletons, hashes, "right"
        )
        doc_ids = batch["doc_id"].to_pylist()
        occurrences_by_context = {}
        matches = []
        for text_idx, (start, pos, stop) in zip(
            text_indices[is_repeated].tolist(), positions[is_repeated].tolist()
        ):
            context = texts[text_idx][pos:stop], texts[text_idx][start:pos][::-1]
            occurrences_by_context.setdefault(context, []).append(
                (doc_ids[text_idx], slice_offset + pos)
            )
        for (suffix, left_context), occurrences in occurrences_by_context.items():
            occurrences.sort()
            matches.append((*occurrences[0], None, suffix, left_context))
            if len(occurrences) > 1:
                left_len, right_len, duplicates = (
                    len(left_context),
                    len(suffix),
                    occurrences[self.keep_first :],
                )
                matches += [
                    (doc_id, pos - left_len, pos + right_len, None, None)
                    for doc_id, pos in duplicates
                ]
        return rows_to_columns(matches, _MATCH_COLUMN_COUNT)

    def reaches(
        self,
        right_contexts: Strings,
        left_contexts: Strings,
        position_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's left and right match lengths, or 0 if no match is long enough.

        Suffixes with a common prefix form an interval in sorted order. Within an interval, a
        member's longest left match is with a neighbour in left-context order. Intervals are
        visited in increasing order of longest common prefix (LCP). ``position_ranks`` ranks the
        suffixes by id and position.
        """
        order = right_contexts.sorted_order()
        left_ranks = np.argsort(left_contexts.sorted_order())
        lcp = right_contexts.common_prefixes(order[:-1], order[1:])
        left_len, right_len = np.zeros((2, len(order)), np.int64)
        active_pairs = np.flatnonzero(lcp >= self.lead)
        while active_pairs.size:
            is_start = np.diff(active_pairs, prepend=-2) > 1
            interval_ids = np.cumsum(is_start) - 1
            depths = np.minimum.reduceat(lcp[active_pairs], np.flatnonzero(is_start))
            members = order[np.concatenate([active_pairs[is_start], active_pairs + 1])]
            group_ids = np.concatenate([interval_ids[is_start], interval_ids])
            group_order = np.argsort(group_ids * len(order) + left_ranks[members])
            members = members[group_order]
            group_ids = group_ids[group_order]

            if self.keep_first:
                left_pairs = _pair_with_nearest_earlier(
                    group_ids, position_ranks[members]
                )
                right_pairs = _pair_with_nearest_earlier(
                    group_ids[::-1], position_ranks[members[::-1]]
                )
                pairs = np.hstack([left_pairs, len(group_ids) - 1 - right_pairs])
            else:
                pairs = np.flatnonzero(group_ids[1:] == group_ids[:-1]) + np.array(
                    [[0], [1]]
                )
            left_lcp = left_contexts.common_prefixes(*members[pairs])
            right_lcp = depths[group_ids[pairs[0]]]
            is_match = left_lcp + right_lcp >= self.length
            for side in pairs[: 1 if self.keep_first else 2, is_match]:
                np.maximum.at(left_len, members[side], left_lcp[is_match])
                np.maximum.at(right_len, members[side], right_lcp[is_match])
            active_pairs = active_pairs[lcp[active_pairs] > depths[interval_ids]]
        return left_len, right_len

    def compare(
        self, bucket: pa.Table, boundaries: list[bytes], is_reversed: bool
    ) -> list:
        """Return the repeated spans in a bucket and the suffixes that may match in other buckets.

        Those suffixes are reversed for the next pass: the left context is appended to the hashed
        prefix, and the rest of the prefix shared with the boundary becomes the left context.
        Duplicates have already matched in this bucket, so only the first is emitted.
        """
        doc_ids, starts, suffixes, left_bytes = (
            bucket[name].to_pylist() for name in ("doc_id", "start", "suffix", "behind")
        )
        left_contexts = Strings.of(left_bytes)
        position_order = np.lexsort((starts, doc_ids))
        left_len, right_len = self.reaches(
            Strings.of(suffixes), left_contexts, np.argsort(position_order)
        )
        matched = np.flatnonzero(right_len)
        if is_reversed:
            left_len, right_len = right_len - self.lead, left_len + self.lead
        matches = [
            (doc_ids[i], starts[i] - left_len[i], starts[i] + right_len[i], None, None)
            for i in matched
        ]

        combined = Strings.of(suffixes + boundaries)
        suffix_indices = np.arange(len(suffixes))
        boundary_lcp = np.zeros_like(suffix_indices)
        for boundary_idx in range(len(suffixes), len(combined.sizes)):
            boundary_lcp = np.maximum(
                boundary_lcp,
                combined.common_prefixes(suffix_indices, np.array([boundary_idx])),
            )
        crosses_boundary = (boundary_lcp >= self.lead) & (
            boundary_lcp + left_contexts.sizes >= self.length
        )
        candidates = {
            (
                suffixes[i][: self.lead] + left_bytes[i],
                suffixes[i][self.lead : boundary_lcp[i]],
            ): i
            for i in position_order[crosses_boundary[position_order]][::-1]
        }
        matches += [
            (doc_ids[i], starts[i], None, *context) for context, i in candidates.items()
        ]
        return rows_to_columns(matches, _MATCH_COLUMN_COUNT)


def _pair_with_nearest_earlier(homes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Pair each index with the nearest preceding one of lower rank in its group (``homes``)."""
    nearest = np.where(np.diff(homes, prepend=-1) == 0, np.arange(len(homes)) - 1, -1)
    pending = np.flatnonzero(nearest >= 0)
    while (pending := pending[ranks[nearest[pending]] > ranks[pending]]).size:
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[nearest[pending] >= 0]
    return np.stack([np.arange(len(homes)), nearest])[:, nearest >= 0]


def _bucket_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct and materialize, bucketed by ``doc_id``."""
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    return materialize_bucketed(rows, "doc_id")


@keeping_only_result
def _search_repeats(
    settled: DataFrame, matcher: _Matcher, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Find the maximal byte spans covered by the matcher's repeats in the bucketed documents."""
    texts = settled.select("doc_id", encode_utf8("document.text").alias("text"))
    matches = materialize(_find_candidate_suffixes(texts, matcher))
    all_matches = matches
    max_ranges = _MAX_RANGES
    max_rows = 2 * bucket_size
    for is_reversed in cycle([False, True]):
        suffixes = matches.where("stop IS NULL")
        count = suffixes.count()
        if count < 2:
            break
        num_buckets = -(-count // bucket_size)
        splitters = _sample_splitters(suffixes, count, min(num_buckets, max_ranges))
        num_shards = -(-num_buckets // max_ranges)
        matches = _sort_buckets(
            suffixes, splitters, num_shards, max_rows, matcher, is_reversed
        )
        matches = materialize(matches)
        all_matches = all_matches.union(matches)
        # Converge on a single unsplit range, which has no boundaries, to guarantee termination.
        max_ranges = max(1, (len(splitters) + 1) // 2)
        max_rows = 2 * max_rows
    spans = _merge(
        all_matches.where("stop IS NOT NULL").select("doc_id", "start", "stop")
    )
    return _code_spans_to_byte_spans(texts, spans) if matcher.in_codes else spans


def _find_candidate_suffixes(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return the suffixes with a non-unique prefix hash, plus any duplicate spans found locally."""

    def extract_anchors(slices, batch, _):
        hashes, text_indices, _ = matcher.anchors(slices)
        return hashes, batch["doc_id"].take(text_indices)

    anchors = _map_slices(texts, matcher, extract_anchors, "hash long, doc_id long")
    hash_counts = anchors.groupBy("hash").agg(F.count("*"), F.min("doc_id"))
    singletons = hash_counts.toDF("hash", "count", "doc_id").where("count = 1")
    singletons = singletons.groupBy("doc_id").agg(
        sort_array(collect_list("hash")).alias("lone")
    )
    joined = colocated_join(texts, singletons, "doc_id", "left")
    return _map_slices(joined, matcher, matcher.suffixes, _MATCHES_SCHEMA)


def _map_slices(
    rows: DataFrame,
    matcher: _Matcher,
    work: Callable[[list[bytes], pa.RecordBatch, int], Sequence],
    schema: str,
) -> DataFrame:
    """Build output columns by calling ``work`` with text slices, their rows and their byte offset.

    Slicing bounds memory use on long texts. Slices overlap by the match length minus one byte.
    """
    arrow_schema = parse_arrow_schema(schema)
    slice_length = _SLICE_BYTES + matcher.length - 1

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                texts = batch["text"][row_slice].to_pylist()
                texts = _encode_words(texts) if matcher.in_codes else texts
                for offset in range(
                    0, max(map(len, texts)) - matcher.length + 1, _SLICE_BYTES
                ):
                    slices = [text[offset : offset + slice_length] for text in texts]
                    yield pa.record_batch(
                        list(work(slices, batch[row_slice], offset)),
                        schema=arrow_schema,
                    )

    return rows.mapInArrow(process_batches, schema)


def _sample_splitters(suffixes: DataFrame, count: int, parts: int) -> list[tuple]:
    """Sample up to ``parts - 1`` evenly spaced sort keys. The choice does not affect the spans."""
    if parts == 1:
        return []
    keys = suffixes.select("suffix", "doc_id", "start")
    fraction = min(1.0, _SAMPLES_PER_RANGE * parts / count)
    stride = max(1, round(fraction * count / parts))
    sample = keys.sample(fraction, seed=0).orderBy(*keys.columns)
    splitters = sample.where(monotonically_increasing_id() % stride == stride - 1)
    return sorted(
        (bytes(suffix), *position) for suffix, *position in splitters.take(parts - 1)
    )


def _sort_buckets(
    suffixes: DataFrame,
    splitters: list[tuple],
    num_shards: int,
    most_rows: int,
    matcher: _Matcher,
    is_reversed: bool,
) -> DataFrame:
    """Range-partition the suffixes by ``splitters`` and compare them within each bucket.

    Oversized ranges are hashed into ``num_shards`` shards, then split into chunks of at most
    ``most_rows`` rows.
    """
    broadcast_splitters = suffixes.sparkSession.sparkContext.broadcast(splitters)
    arrow_schema = parse_arrow_schema(_MATCHES_SCHEMA)

    @arrow_udf("int")
    def find_range(suffix: pa.Array, doc_id: pa.Array, start: pa.Array) -> pa.Array:
        keys = zip(suffix.to_pylist(), doc_id.to_pylist(), start.to_pylist())
        return pa.array(
            [bisect_right(broadcast_splitters.value, key) for key in keys], pa.int32()
        )

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        range_id = bucket["range"][0].as_py()
        boundaries = [
            key[0]
            for key in broadcast_splitters.value[max(0, range_id - 1) : range_id + 1]
        ]
        if num_shards > 1:
            boundaries += bucket["boundary"].drop_null().to_pylist()
        return pa.table(
            matcher.compare(bucket, boundaries, is_reversed), schema=arrow_schema
        )

    with_range = suffixes.withColumn("range", find_range("suffix", "doc_id", "start"))
    if num_shards == 1:
        return with_range.groupBy("range").applyInArrow(compare_bucket, _MATCHES_SCHEMA)
    shard = pmod(xxhash64(substring("suffix", 1, matcher.lead)), num_shards)
    chunks = _cut_shards(with_range.withColumn("shard", shard), most_rows)
    return chunks.groupBy("range", "shard", "piece").applyInArrow(
        compare_bucket, _MATCHES_SCHEMA
    )


def _cut_shards(suffixes: DataFrame, most_rows: int) -> DataFrame:
    """Split each shard into chunks (``piece``), since hashing cannot separate equal prefixes.

    The suffixes on either side of a split become each other's ``boundary`` and act as splitters
    without a broadcast. A shard's chunks stay in the same task, so this adds no shuffle.
    """
    window = Window.partitionBy("range", "shard").orderBy("suffix", "doc_id", "start")
    rank = row_number().over(window) - 1
    prev_suffix = lag("suffix").over(window)
    next_suffix = F.lead("suffix").over(window)
    boundary = when(rank % most_rows == 0, prev_suffix).when(
        rank % most_rows == most_rows - 1, next_suffix
    )
    return suffixes.withColumns(
        {"piece": floor(rank / most_rows), "boundary": boundary}
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start") > prev_max_stop)
    runs = flagged.withColumn("run", count_if("after_gap").over(window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's merged spans into a sorted ``spans`` array."""
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def _encode_words(texts: list[bytes]) -> list[bytes]:
    """Encode each text as a sequence of fixed-width word codes with no separators."""
    words = Words.of(texts)
    encoded = (
        mix_bits(words.hashes())
        .view(np.uint8)
        .reshape(-1, 8)[:, :_CODE_BYTES]
        .tobytes()
    )
    return [
        encoded[start:stop]
        for start, stop in pairwise((words.bounds * _CODE_BYTES).tolist())
    ]


def _code_spans_to_byte_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert word-code spans to byte spans. ``texts`` must be bucketed by ``doc_id``."""

    def to_byte_spans(texts, batch):
        spans = batch["spans"]
        offsets = np.hstack([*map(_get_word_byte_offsets, texts, spans.to_pylist())])
        return batch["doc_id"].take(spans.value_parent_indices()), *offsets

    joined = colocated_join(texts, _group_spans_by_document(spans), "doc_id", "inner")
    return map_text_batches(joined, to_byte_spans, "doc_id long, start long, stop long")


def _get_word_byte_offsets(text: bytes, spans: list[dict]) -> np.ndarray:
    """Return the start and stop byte offsets of the words whose codes are fully inside each span."""
    is_word_byte = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    starts, stops = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    first_words = [-(-span["start"] // _CODE_BYTES) for span in spans]
    last_words = [span["stop"] // _CODE_BYTES - 1 for span in spans]
    return np.stack([starts[first_words], stops[last_words]])


def _remove_words_in_spans(text: bytes, spans: list[dict] | None) -> bytes | None:
    """Remove the words fully inside ``spans``, or return None if there are no such words."""
    padded, pieces, start = b" " + text + b" ", [], 0
    for span in spans or ():
        match = _INNER_WORDS_PATTERN.match(padded, span["start"], span["stop"] + 2)
        if match and match[1].strip():
            pieces.append(padded[start : match.start(1)])
            start = match.end(1)
    if not pieces:
        return None
    return b"\n".join(filter(None, map(bytes.strip, [*pieces, padded[start:]])))
