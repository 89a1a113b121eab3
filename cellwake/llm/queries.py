"""Named queries that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from cellwake.llm import (
    collocations,
    debruijn,
    decontamination,
    embedding_dedup,
    language,
    mixing,
    neighbours,
    simhash,
    suffixes,
    token_counts,
    toxicity,
    urls,
)
from cellwake.llm.corpus import read_table
from cellwake.llm.settings import configure_session

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained with a 25% holdout."""
    docs = _load_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    prediction = language.identify_language(
        "text", language.learn_prototypes(docs.where(~held_out))
    )
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select("doc_id", "held_out", "guess.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and summarise the result per document."""
    deduplicated = debruijn.remove_repeated_passages(
        _load_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals and the quantile at each such context limit."""
    docs = _load_table(spark, data_dir, "documents")
    lengths = token_counts.compute_token_counts(docs, token_counts.read_vocabulary())
    return token_counts.compute_length_histogram(lengths)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a source mix the same size as the corpus."""
    plan = mixing.plan_mix(_load_table(spark, data_dir, "documents"))
    sampled_words = expr("copies * size AS taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        _load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs, labels = (
        _load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(5) == 0
    scored = toxicity.train(docs, labels.where(~held_out)).score(docs)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding."""
    vectors = _load_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise the result per document.

    A passage of over 50 short words can fall below that threshold, so ``n_repeated_bytes`` counts
    the bytes in repeats that meet either the byte or the word threshold; the pipeline removes both.
    """

    def total_length_sql(spans_col: str) -> str:
        return f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"

    docs = _load_table(spark, data_dir, "documents")
    return suffixes.strip_repeated_spans(
        docs, least_words=suffixes.MIN_REPEAT_WORDS
    ).selectExpr(
        "doc_id",
        "bigint(ifnull(octet_length(document.text), 0)) AS n_bytes",
        f"{total_length_sql('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(array_join(CAST(pieces AS array<string>), ''), 256) AS kept_sha256",
        f"{total_length_sql('wider_spans')} AS n_repeated_bytes",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    return urls.apply_url_rules(
        _load_table(spark, data_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(_load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent two- to four-word phrases per language by collocation score."""
    return collocations.find_collocations(_load_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine >= 0.9, its group, and the audited recall."""
    result = embedding_dedup.find_near_duplicates(
        _load_table(spark, data_dir, "embeddings")
    )
    return result.groups.withColumn("audited_recall", lit(result.recall))


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure_session(spark), data_dir, name)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
