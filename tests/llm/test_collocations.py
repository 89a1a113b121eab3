import random
import re
from collections import Counter

import pytest

from cellwake.llm import collocations, phrases, queries
from cellwake.llm.sql import COLLOCATIONS_SQL
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, table

TEXTS_SCHEMA = "lang string, text string"
PHRASES_SCHEMA = "lang string, phrase string, words int, count long"


def counts_by_brute_force(rows, max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = (text or "").encode().lower().decode()
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, tuple(words[start:stop])] += 1
    return counts


def collocations_by_brute_force(
    rows, min_count: int = 30, top_k: int = 2000
) -> list[tuple]:
    counts = counts_by_brute_force(rows)
    ranked = []
    for lang in {lang for lang, _ in counts}:
        frequent = {
            phrase: freq
            for (phrase_lang, phrase), freq in counts.items()
            if phrase_lang == lang and freq >= min_count
        }
        candidates = {
            phrase: freq for phrase, freq in frequent.items() if len(phrase) > 1
        }
        padded_counts = {
            f" {' '.join(phrase)} ": freq for phrase, freq in candidates.items()
        }
        scored = []
        for (phrase, freq), text in zip(candidates.items(), padded_counts):
            containing_counts = [
                count
                for other, count in padded_counts.items()
                if text in other and text != other
            ]
            if 100 * max(containing_counts, default=0) >= 80 * freq:
                continue
            splits = [
                (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
                for k in range(1, len(phrase))
            ]
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * freq // sum(split)
            )
            scored.append(
                (
                    text[1:-1],
                    freq,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * freq // sum(weakest_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        "the",
        "OF",
        "new York",
        "É",
        "é",
        "😀",
        "￿",
        "a b",
        "\x00",
        "z",
        "a b c d e",
    ]
    separators = [" "] * 12 + ["\t ", ". ", ",", "\r\n", "\v", "?!"]

    def generate_text(size: int) -> str:
        sampled_words = rng.choices(words, range(len(words), 0, -1), k=size)
        return "".join(word + rng.choice(separators) for word in sampled_words)

    generated_rows = [
        (rng.choice(["aa", "bb", "und", None, ""]), generate_text(60))
        for _ in range(100)
    ]
    return [
        *generated_rows,
        *generated_rows[:10],
        ("aa", "la " * 500),
        *(("aa", text) for text in EDGE_CASE_TEXTS),
    ]


def test_query_matches_reference_sql(spark, warehouse):
    assert_matches_sql(
        queries.phrase_collocations(spark, warehouse), COLLOCATIONS_SQL, warehouse
    )


@pytest.mark.parametrize(
    "sample_share, filter_bytes, passes",
    [(1.0, 2**16, 1), (0.0, 2**16, 4), (0.3, 8, 1)],
    ids=["a perfect sample", "a sample that misses everything", "a full filter"],
)
def test_counts_are_exact_regardless_of_sampled_candidates(
    spark, monkeypatch, rows, sample_share, filter_bytes, passes
):
    monkeypatch.setattr(phrases, "_TEXT_BYTES_PER_STRETCH", 300)
    monkeypatch.setattr(phrases, "_COUNTS_PER_MERGE", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    docs = with_conflicting_columns(table(session, TEXTS_SCHEMA, rows)).coalesce(3)
    result = phrases.find_frequent_phrases(docs, 5, 4, sample_share, filter_bytes)
    assert to_multiset(result.drop("pass_no")) == to_multiset(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts_by_brute_force(rows).items()
        if count >= 5
    )
    assert max(row.pass_no for row in result.collect()) == passes


def test_top_k_ranking_matches_brute_force_with_hot_keys(strained, rows):
    result = collocations.find_collocations(
        table(strained, TEXTS_SCHEMA, rows), least=4, top=9
    )
    assert to_multiset(result) == to_multiset(collocations_by_brute_force(rows, 4, 9))


def test_ranking_handles_large_counts_tied_splits_and_subsumption_threshold(spark):
    scale = 10**17
    counts = {"": 90 * scale, "a": 50 * scale, "b": 60 * scale, "c": 50 * scale + 7}
    counts |= {"a b": 50 * scale, "b c": 50 * scale + 1, "a b c": 40 * scale}
    phrases_df = table(
        spark, PHRASES_SCHEMA, [("aa", p, len(p.split()), n) for p, n in counts.items()]
    )
    assert to_multiset(collocations.rank_collocations(phrases_df)) == to_multiset(
        [
            (
                "aa",
                1,
                "b c",
                counts["b c"],
                counts["b"],
                counts["c"],
                counts[""],
                909_090,
            ),
            (
                "aa",
                2,
                "a b c",
                counts["a b c"],
                counts["a"],
                counts["b c"],
                counts[""],
                799_999,
            ),
        ]
    )
