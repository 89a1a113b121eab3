"""Corpus table schemas and helpers for reading, deduplicating and joining the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_json

from cellwake.operators.skew import lookup_join
from cellwake.workspace import materialize

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, a superset of those in ``TABLES``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row for each non-null value of ``key_col``.

    Rows that share a key are treated as duplicate deliveries of one record, and the row with the
    greatest ``order_col`` is kept. Only the keys and the duplicate rows are shuffled, provided
    the duplicate keys are few enough to broadcast.
    """
    df = df.where(isnotnull(key_col))
    duplicate_keys = df.groupBy(key_col).count().where("count > 1").select(key_col)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys, keyed = materialize(duplicate_keys), df.select(
        key_col, struct("*").alias("row")
    )
    unique, duplicates = (
        lookup_join(keyed, duplicate_keys, [key_col], how)
        for how in ("left_anti", "left_semi")
    )
    max_row = max_by("row", struct(col("row")[order_col], to_json("row")))
    deduplicated = duplicates.groupBy(key_col).agg(max_row.alias("row"))
    return unique.select("row.*").union(materialize(deduplicated.select("row.*")))


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, nesting the ``docs`` columns in ``document`` to avoid name collisions."""
    return docs.select("doc_id", struct("*").alias("document")).join(
        results, "doc_id", how
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return join_documents(docs, excluded.select("doc_id"), "left_anti").select(
        "document.*"
    )
