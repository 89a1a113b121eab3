import re

import pytest

from cellwake.llm import debruijn, queries
from cellwake.llm.sql import UNREPEATED_WORDS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    replace_random_words,
    prose,
)
from tests.support import assert_matches_sql, to_multiset


def brute_force(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id] = (
            len(words),
            len(removed_positions),
            deduplicated_text.decode(),
        )
        seen.update(ngrams)
    return result


def test_query_matches_reference_sql(spark, warehouse):
    assert_matches_sql(
        queries.substring_dedup(spark, warehouse), UNREPEATED_WORDS_SQL, warehouse
    )


@pytest.mark.parametrize("window, hash_bits", [(13, 64), (4, 64), (13, 9)])
def test_dedup_matches_brute_force_with_edge_cases_and_hash_collisions(
    strained, window, hash_bits
):
    passage = prose(0, 20)
    texts = [
        f"{prose(seed, 5)} {passage}\n{prose(-seed, seed % 4)}" for seed in range(1, 60)
    ]
    texts += [replace_random_words(prose(100, 80), seed, 2) for seed in range(15)]
    texts += [
        f"{passage} and again {passage}",
        "la " * 200,
        "la " * 30,
        "do re " * 40,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        prose(200 + size, size) for size in (window - 1, window) for _ in range(2)
    ]
    texts += [prose(300, 4000), prose(300, 3000) + " " + "w" * 5000, prose(301, 30) * 3]
    texts = {(37 * i) % 101 * 2**40 - 2**45: text for i, text in enumerate(texts)}
    result = debruijn.remove_repeated_passages(
        create_documents(strained, texts, 5), window, hash_bits
    )
    assert collect_by_doc_id(result, "n_words", "n_removed", "kept") == brute_force(
        texts, window
    )


def test_edges_compact_into_unitigs_between_branch_nodes(spark):
    docs = create_documents(
        spark, ["a b c d e f g", "a b c d e f g", "x c d e y"], parts=1
    )
    unitigs = debruijn.compact_to_unitigs(debruijn.find_repeated_edges(docs, window=2))
    actual = unitigs.select(
        "doc_id", "position", "source_id", "source_position", "edges"
    )
    assert to_multiset(actual) == to_multiset(
        [(1, 0, 0, 0, 2), (1, 2, 0, 2, 2), (1, 4, 0, 4, 2), (2, 1, 0, 2, 2)]
    )


def test_edge_shuffle_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(debruijn, "_TEXT_BYTES_PER_BUCKET", 10)
    edges = debruijn.find_repeated_edges(create_documents(spark, ["word " * 1600]))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(bucket#\d+L, 100\)", plan)
