import re

from cellwake.llm import decontamination, queries
from cellwake.llm.corpus import TABLES
from cellwake.llm.sql import CONTAMINATION_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    prose,
)
from tests.support import assert_matches_sql, table


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_query_matches_reference_sql(spark, warehouse):
    result = queries.benchmark_decontamination(spark, warehouse)
    assert_matches_sql(result, CONTAMINATION_SQL, warehouse)


def test_detects_all_ngram_matches_and_ignores_shorter_overlaps(strained):
    question = prose(0, 40).split()
    preamble = prose(1, 11)
    items = [
        (1, " ".join(question)),
        (1, prose(2, 13)),
        (2, "Short, but WHOLE"),
        (3, "x"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, prose(3, 10)),
        (6, "ha " * 20),
        (7, prose(2, 13)),
    ]
    items += [(n, f"{preamble} {prose(n, 9)}") for n in range(10, 40)]
    texts = [
        f"{prose(50 + n, 7)} {'-'.join(question[n : n + size])}. {prose(90 + n, 7)}"
        for n in range(28)
        for size in (12, 13)
    ]
    texts += [f"{preamble} {prose(10 + n % 2, n % 4)}" for n in range(60)]
    texts += [f"{prose(2, 13)} {prose(4, size)}" for size in (247, 248)]
    texts += [
        "short but whole; SHORT but",
        prose(3, 10),
        "ha " * 12,
        "ha " * 99,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{prose(5, 20_000)} {' '.join(question)}"]
    benchmark = table(strained, TABLES["benchmark"], items)
    report = decontamination.measure_contamination(
        create_documents(strained, texts), benchmark
    )
    actual = collect_by_doc_id(report, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == {
        doc_id: brute_force(text, items) for doc_id, text in enumerate(texts)
    }


def test_empty_benchmark_keeps_all_documents(spark):
    docs = create_documents(spark, ["clean", None])
    benchmark = table(spark, TABLES["benchmark"], [])
    clean_docs = decontamination.remove_contaminated(docs, benchmark)
    assert collect_by_doc_id(clean_docs, "text") == {0: "clean", 1: None}


def test_heavily_repeated_passage_does_not_cause_join_explosion(strained):
    passage = prose(0, 40)
    items = [(n, passage) for n in range(3000)] + [(3000, prose(1, 20))]
    benchmark = table(strained, "item_id long, text string", items)
    docs = create_documents(
        strained, [f"{passage} " * 3000, f"{prose(1, 20)} {passage}", prose(2, 9)]
    )
    actual = collect_by_doc_id(
        decontamination.measure_contamination(docs, benchmark), "n_hit", "item_ids"
    )
    assert actual == {
        0: (120_000, list(range(3000))),
        1: (60, list(range(3001))),
        2: (0, []),
    }
