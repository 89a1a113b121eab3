"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "é",
    "12 + 34",
    "\x00\x00",
    "ÀB\u00a0c\u2028d",
    "😀 漢字",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "document",
    "size",
    "spans",
    "fingerprint",
    "score",
    "copies",
    "a.b",
]


def create_documents(spark, texts, parts: int = 3):
    """Create a DataFrame with ``parts`` partitions from texts (ids from 0) or a dict by id."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, DOCS_SCHEMA, list(rows)).repartition(parts)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def prose(seed: int, words: int, letters: str = "abcdefghijklmnopqrstuvwxyzé") -> str:
    """Generate a text of random words, each two to eleven letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng.getrandbits(32), 1)
    return " ".join(words)


def read_parquet_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
