import hashlib
import random
import re
from collections import Counter

import pytest

from cellwake.llm import queries, suffixes
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    replace_random_words,
    prose,
    read_parquet_rows,
)
from tests.support import to_multiset, table


def brute_force(texts: dict, min_bytes: int, keep_first: bool = False) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes_by_doc = {
        doc_id: [
            hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in hashes_by_doc.values()
        for window_hash in doc_hashes
    )
    spans, seen = [], set()
    for doc_id, doc_hashes in sorted(hashes_by_doc.items()):
        duplicate_mask = bytearray(len(encoded[doc_id]))
        for start, window_hash in enumerate(doc_hashes):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window_hash)
        spans += [(doc_id, *run.span()) for run in re.finditer(b"x+", duplicate_mask)]
    return spans


def passages_by_brute_force(texts: dict, min_words: int) -> list[tuple]:
    words_by_doc = {
        doc_id: list(re.finditer(rb"\S+", (text or "").encode()))
        for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [
            tuple(word[0] for word in words[i : i + min_words])
            for i in range(len(words) - min_words + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    spans = []
    for doc_id, words in words_by_doc.items():
        duplicate_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                duplicate_mask[start : start + min_words] = b"x" * min_words
        word_spans = (run.span() for run in re.finditer(b"x+", duplicate_mask))
        spans += [
            (doc_id, words[start].start(), words[stop - 1].end())
            for start, stop in word_spans
        ]
    return spans


def test_query_matches_brute_force(spark, small_warehouse):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(small_warehouse, "documents")
    }
    spans, expected = brute_force(texts, 400), {}
    for doc_id, text in texts.items():
        retained = bytearray(text.encode())
        doc_spans = [span[1:] for span in spans if span[0] == doc_id]
        size = len(retained)
        for start, stop in reversed(doc_spans):
            del retained[start:stop]
        expected[doc_id] = (
            size,
            size - len(retained),
            len(doc_spans),
            hashlib.sha256(retained).hexdigest(),
        )
    result_df = queries.suffix_array_dedup(spark, small_warehouse)
    assert (
        spans
        and collect_by_doc_id(
            result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )

    repeated_offsets = {doc_id: set() for doc_id in texts}
    for doc_id, start, stop in spans + passages_by_brute_force(texts, 51):
        repeated_offsets[doc_id].update(range(start, stop))
    assert collect_by_doc_id(result_df, "n_repeated_bytes") == {
        doc_id: len(offsets) for doc_id, offsets in repeated_offsets.items()
    }
    assert any(len(repeated_offsets[doc_id]) > expected[doc_id][1] for doc_id in texts)


def test_finds_repeated_spans_at_or_above_min_length(spark):
    texts = list(EDGE_CASE_TEXTS)
    for size in (398, 399, 400, 401, 1000):
        shared = prose(size, 300, "abcdefgh")[:size]
        texts += [
            f"{prose(size + 1, 70)}<{shared}>",
            f"[{shared}]{prose(size + 2, 70)}",
        ]
    base_text = prose(5, 200)
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 500,
        base_text,
        base_text[:300],
        base_text[300:600],
    ]
    texts += [prose(6, 30_000) + prose(7, 90) + "#" + prose(6, 30_000)[126_000:128_000]]
    texts = dict(enumerate(texts))
    assert to_multiset(
        suffixes.repeated_spans(create_documents(spark, texts))
    ) == to_multiset(brute_force(texts, 400))


@pytest.mark.parametrize("length, bucket_size", [(8, 5), (19, 40), (120, 25)])
@pytest.mark.parametrize("keep_first", [False, True], ids=["all", "later"])
def test_finds_matches_across_bucket_boundaries(spark, length, bucket_size, keep_first):
    rng = random.Random(length)
    passage = prose(0, 40, "ab")[: length * 3 // 4]

    def generate_noise():
        return "".join(
            rng.choices("ab", [30 if length > 50 else 1, 1], k=rng.randrange(length))
        )

    texts = [generate_noise() + passage + generate_noise() for _ in range(300)]
    texts += [replace_random_words(prose(1, 60), seed, 3) for seed in range(20)]
    texts = dict(enumerate(texts, -150))
    result_df = suffixes.repeated_spans(
        create_documents(spark, texts), length, bucket_size, keep_first
    )
    assert to_multiset(result_df) == to_multiset(brute_force(texts, length, keep_first))


def test_subdivides_ranges_when_max_ranges_is_reached(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_MAX_RANGES", 3)
    texts = dict(
        enumerate(
            replace_random_words(prose(seed % 9, 50), seed, 4) for seed in range(60)
        )
    )
    result_df = suffixes.repeated_spans(
        create_documents(spark, texts), 50, bucket_size=20
    )
    assert to_multiset(result_df) == to_multiset(brute_force(texts, 50))


@pytest.mark.parametrize("keep_first", [False, True], ids=["all", "later"])
def test_splits_shard_with_common_prefix_without_losing_matches(
    spark, monkeypatch, keep_first
):
    rng = random.Random(0)
    original_cut_shards = suffixes._cut_shards
    sizes_by_pass = []

    def cut_shards_spy(*args):
        splits_df = original_cut_shards(*args)
        sizes_by_pass.append(
            (
                to_multiset(splits_df.select("shard")),
                to_multiset(splits_df.select("shard", "piece")),
            )
        )
        return splits_df

    def generate_noise():
        return "".join(rng.choices("ab", k=12))

    monkeypatch.setattr(suffixes, "_MAX_RANGES", 1)
    monkeypatch.setattr(suffixes, "_cut_shards", cut_shards_spy)
    texts = dict(
        enumerate(
            generate_noise() + prose(0, 20)[:34] + generate_noise() for _ in range(400)
        )
    )
    result_df = suffixes.repeated_spans(
        create_documents(spark, texts), 46, 20, keep_first
    )
    expected = brute_force(texts, 46, keep_first)
    assert 20 < len(expected) < 380 and to_multiset(result_df) == to_multiset(expected)
    shard_sizes, split_sizes = sizes_by_pass[0]
    assert max(shard_sizes.values()) > 200 and max(split_sizes.values()) == 40


@pytest.mark.parametrize(
    "length, bucket_size", [(51, suffixes.SUFFIXES_PER_BUCKET), (7, 150)]
)
def test_finds_repeated_passages_at_or_above_min_word_count(spark, length, bucket_size):
    texts = [*EDGE_CASE_TEXTS, "la " * length, "do " * (length + 1)]
    for size in (length - 1, length, length + 1):
        shared = prose(size, size)
        texts += [
            f"{prose(-size, 9)} {shared}",
            "\t" + shared.replace(" ", " \r\n") + " end",
        ]
    texts += [replace_random_words(prose(100, 200), seed, 3) for seed in range(5)]
    long_text = prose(101, 20_000)
    texts += [long_text, " ".join(long_text.split()[16_350:16_420])]
    texts = dict(enumerate(texts, -5))
    result_df = suffixes.repeated_passages(
        create_documents(spark, texts), length, bucket_size
    )
    assert to_multiset(result_df) == to_multiset(passages_by_brute_force(texts, length))


def test_removes_repeated_short_word_passages_and_long_substrings(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    substring = prose(0, 99).replace(" ", "-")
    texts = [
        f"a {passage} {substring}",
        f"b {passage} c",
        f"d {substring} e",
        f"{substring}?",
        passage[3:],
    ]
    result_df = suffixes.remove_repeated_text(
        create_documents(spark, [*texts, None]), least_words=51
    )
    assert collect_by_doc_id(result_df, "text") == dict(
        enumerate([texts[0], "b\nc", "d\ne", *texts[3:], None])
    )


def test_removal_preserves_word_boundaries_and_updates_n_chars(spark):
    shared = prose(0, 100)
    first_word, *_, last_word = shared.split()
    texts = [
        f"ü é{shared}漢!",
        f"ɩ{shared}漣?",
        shared,
        None,
        " untouched ",
        "again " * 99_999,
    ]
    docs = table(
        spark, f"{DOCS_SCHEMA}, n_chars int", [(*row, -1) for row in enumerate(texts)]
    )
    result_df = suffixes.remove_repeated_text(docs)
    expected_text = f"ɩ{first_word}\n{last_word}漣?"
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df) == to_multiset(
        [
            (0, texts[0], -1),
            (1, expected_text, len(expected_text)),
            (3, None, -1),
            (4, texts[4], -1),
            (5, "again", 5),
        ]
    )


def test_keeps_first_text_intact_and_only_differing_parts_of_near_duplicate(spark):
    words = prose(0, 600).split()
    edited_words = [
        f"zzz{i}" if i % 100 == 75 else word for i, word in enumerate(words)
    ]
    docs = create_documents(spark, [" ".join(words), " ".join(edited_words)])
    actual = collect_by_doc_id(
        suffixes.remove_repeated_text(docs, least_words=51), "text"
    )
    assert (
        actual[0] == " ".join(words)
        and actual[1].split() == edited_words[75:500:100] + edited_words[575:]
    )


def test_rows_with_same_id_are_not_treated_as_repeated_text(spark):
    text = prose(0, 100)
    docs = table(spark, DOCS_SCHEMA, [(1, text), (1, text), (1, ""), (None, text)])
    assert to_multiset(suffixes.remove_repeated_text(docs)) == to_multiset([(1, text)])
