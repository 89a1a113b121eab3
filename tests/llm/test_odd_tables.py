"""Test every query on empty tables and on tables with nulls, duplicates and extra columns."""

import hashlib
from collections import Counter
from zlib import crc32

import pytest
import tiktoken

import corpus_pipeline
from cellwake.llm import queries, token_counts
from cellwake.llm.__main__ import main
from cellwake.llm.corpus import TABLES, deduplicate_by_id
from tests.llm import test_collocations, test_language, test_suffixes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

DOCUMENTS = [
    (doc_id, prose(doc_id % 15, 90), "aa", "web", None) for doc_id in range(20)
]
DOCUMENTS += [
    (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 20)
]
DOCUMENTS += [(29, "again " * 100_000, "aa", "web", 0)]
TEXTS = {doc_id: text or "" for doc_id, text, *_ in DOCUMENTS} | {
    1: max(prose(1, 90), "rival")
}
DOCUMENTS += [
    DOCUMENTS[0],
    (1, "rival", "bb", "book", 5),
    (None, "no id", None, None, None),
    {},
]

ROWS = {
    "documents": DOCUMENTS,
    "labels": [(doc_id, None, doc_id % 2) for doc_id in range(25)]
    + [(0, 1, 1), (26, None, None), {}],
    "benchmark": [(1, prose(7, 30)), (1, prose(7, 30)), (None, "x"), {}],
    "pages": [(1, "s://a.com/", None), (1, "s://a.com/", None), (2, None, ""), {}],
    "embeddings": [
        (0, [1.0], None),
        (0, [1.0], None),
        (20, [1.0], 1),
        (3, None, 1),
        {},
    ],
}

EVERY_ROW = [row[:3] for row in DOCUMENTS[:-1]] + [(None, None, None)]

QUERIES = [
    queries.language_id,
    queries.substring_dedup,
    queries.token_histogram,
    queries.source_mix,
    queries.benchmark_decontamination,
    queries.toxicity_scores,
    queries.nearest_neighbours,
    queries.suffix_array_dedup,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.phrase_collocations,
    queries.embedding_groups,
]


def digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpora")
    for name, rows in ROWS.items():
        edge_case_df = with_conflicting_columns(
            table(spark, TABLES[name], rows)
        ).coalesce(2)
        edge_case_df.write.parquet(f"{base_dir}/odd/{name}.parquet")
        edge_case_df.limit(0).write.parquet(f"{base_dir}/empty/{name}.parquet")
    return base_dir


@pytest.fixture
def odd(spark, corpora):
    return lambda query: query(spark, f"{corpora}/odd")


def test_predicts_language_for_every_row(odd):
    training_rows = [
        (lang, text)
        for doc_id, text, lang in EVERY_ROW
        if crc32(str(doc_id).encode()) % 4 != 2
    ]
    predictions = test_language.predictions_by_brute_force(
        training_rows, [text for _, text, _ in EVERY_ROW]
    )
    result_df = odd(queries.language_id).selectExpr(
        "doc_id", "lang_pred", "round(score, 9)"
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *prediction) for row, prediction in zip(EVERY_ROW, predictions)
    )


def test_substring_dedup_removes_words_only_from_later_duplicates(odd):
    expected = []
    for doc_id, text in TEXTS.items():
        words = text.encode().split()
        retained_words = (
            [] if doc_id in range(15, 20) and text == TEXTS[doc_id - 15] else words
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(retained_words),
                digest(b" ".join(retained_words)),
            )
        )
    assert to_multiset(odd(queries.substring_dedup)) == to_multiset(expected)


def test_token_histogram_counts_every_row(odd):
    ranks = token_counts.read_vocabulary()
    pattern = token_counts.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = Counter(
        len(encoding.encode_ordinary(text or "")) for _, text, _ in EVERY_ROW
    )
    assert (
        dict(odd(queries.token_histogram).select("n_tokens", "n_docs").collect())
        == expected
    )


def test_small_and_null_sources_are_upsampled_to_the_copy_limit(odd):
    rows = odd(queries.source_mix).collect()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in TEXTS.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.taken == 3 * row.size for row in rows if row.source != "web")
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_detects_contamination_from_benchmark_items_with_duplicate_or_null_ids(odd):
    result_df = odd(queries.benchmark_decontamination).select(
        "doc_id", "n_hit", "n_items"
    )
    expected = dict.fromkeys(TEXTS, (0, 0)) | {
        7: (30, 1),
        20 + EDGE_CASE_TEXTS.index("x"): (1, 0),
    }
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *counts) for doc_id, counts in expected.items()
    )


def test_toxicity_scores_match_for_identical_texts_and_treat_null_as_empty(odd):
    scores = [(row.doc_id, row.score) for row in odd(queries.toxicity_scores).collect()]
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, *_ in EVERY_ROW
    )
    assert all(0 <= score <= 1 for _, score in scores)
    for equivalent_ids in ((0, 15), (2, 17), (20, 21)):
        assert len({score for doc_id, score in scores if doc_id in equivalent_ids}) == 1


def test_only_valid_vectors_match_as_neighbours_or_duplicates(odd):
    assert to_multiset(odd(queries.nearest_neighbours)) == to_multiset(
        [(0, 1, 20, 1.0), (20, 1, 0, 1.0)]
    )
    assert to_multiset(
        odd(queries.embedding_groups).drop("audited_recall")
    ) == to_multiset([(0, 1, 0, True), (20, 1, 0, False), (3, 0, 3, True)])


def test_suffix_array_dedup_removes_all_bytes_from_duplicate_and_periodic_texts(odd):
    emptied_ids = {doc_id for doc_id, *_ in test_suffixes.brute_force(TEXTS, 400)}
    expected = []
    for doc_id, text in TEXTS.items():
        size = len(text.encode())
        retained = b"" if doc_id in emptied_ids else text.encode()
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                doc_id in emptied_ids,
                digest(retained),
                size - len(retained),
            )
        )
    assert to_multiset(odd(queries.suffix_array_dedup)) == to_multiset(expected)


def test_returns_url_verdict_for_every_page(odd):
    null_url_rows = [(page_id, "", "", None, "allow") for page_id in (2, None)]
    assert to_multiset(odd(queries.url_verdicts)) == to_multiset(
        [(1, "a.com", "/", "com/", "allow")] * 2 + null_url_rows
    )


def test_simhash_groups_duplicate_and_blank_texts(odd):
    first_id_by_words = {
        tuple(text.encode().split()): doc_id for doc_id, text in reversed(TEXTS.items())
    }
    groups = dict(
        odd(queries.simhash_groups).select("doc_id", "component_id").collect()
    )
    assert groups == {
        doc_id: first_id_by_words[tuple(text.encode().split())]
        for doc_id, text in TEXTS.items()
    }


def test_collocations_count_every_row(odd):
    rows = [(lang, text) for _, text, lang in EVERY_ROW]
    expected = test_collocations.collocations_by_brute_force(rows)
    assert expected and to_multiset(odd(queries.phrase_collocations)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda q: q.__name__
)
def test_empty_tables_give_empty_results(spark, corpora, query):
    assert query(spark, f"{corpora}/empty").collect() == []


def test_pipeline_preserves_extra_columns(spark, corpora):
    rows = corpus_pipeline.run(spark, f"{corpora}/odd").collect()
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def test_cli_writes_result_to_parquet(spark, corpora, tmp_path):
    main(["language_id", f"{corpora}/odd", f"{tmp_path}/languages"])
    assert spark.read.parquet(f"{tmp_path}/languages").count() == len(DOCUMENTS)


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
    )
    assert to_multiset(deduplicate_by_id(docs)) == to_multiset([(1, "b"), (2, None)])


def test_deduplicate_by_id_avoids_shuffle_with_few_duplicates(spark, corpora):
    docs = deduplicate_by_id(spark.read.parquet(f"{corpora}/odd/documents.parquet"))
    assert (
        "hashpartitioning" not in docs._jdf.queryExecution().executedPlan().toString()
    )
    assert docs.count() == len(TEXTS)


def test_deduplicate_by_id_handles_skewed_key_without_broadcast(strained):
    unique_rows = [(doc_id, "once") for doc_id in range(1, 100)]
    docs = table(
        strained,
        DOCS_SCHEMA,
        unique_rows + [(0, f"{i:02}") for i in range(100)] + [(1, "again")],
    )
    assert to_multiset(deduplicate_by_id(docs)) == to_multiset(
        [(0, "99"), *unique_rows]
    )
