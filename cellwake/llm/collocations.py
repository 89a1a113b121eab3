"""Score and rank collocations.

A phrase's cohesion is the minimum score over all of its two-way splits. Each split is scored by
the Dice coefficient of its parts, scaled so that 1,000,000 means they only ever occur together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from cellwake.llm.phrases import MIN_COUNT, MAX_PHRASE_WORDS, find_frequent_phrases
from cellwake.operators.ranking import top_per_key
from cellwake.operators.skew import lookup_join
from cellwake.workspace import materialize

DEFAULT_TOP_K = 2000
SUBSUMPTION_PERCENT = 80

_PHRASE_KEYS = ["lang", "phrase"]
_MERGE_FAN_IN = 8


def find_collocations(
    docs: DataFrame,
    least: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find the frequent phrases in ``docs`` and rank them as collocations.

    See ``find_frequent_phrases`` and ``rank_collocations`` for edge cases.
    """
    return rank_collocations(find_frequent_phrases(docs, least, max_words), top)


def rank_collocations(phrases: DataFrame, top: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``top`` rows of ``score_cohesion`` for each language.

    Adds ``rank`` and the language's total word count, ``n``. Phrases are ranked by descending
    score, with ties broken by higher frequency and then by byte order. Languages with no frequent
    two-word phrase are omitted.
    """
    word_counts = phrases.where("words = 0").select("lang", col("count").alias("n"))
    ranked = _top_k_per_language(materialize(score_cohesion(phrases)), top).join(
        word_counts, "lang"
    )
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_cohesion(
    phrases: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Compute the minimum split ``score`` of each multi-word phrase from ``find_frequent_phrases``.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of the left and right parts of
    the lowest-scoring split. Ties go to the leftmost split. A phrase is dropped if a longer
    frequent phrase accounts for at least ``subsumption_percent`` percent of its occurrences.
    The arithmetic is exact for any counts.
    """
    splits = phrases.where("words > 1").selectExpr(
        *_PHRASE_KEYS, "words", "count AS a", "explode(sequence(1, words - 1)) AS cut"
    )
    parts_expr = """stack(2,
        true, substring_index(phrase, ' ', cut),
        false, substring_index(phrase, ' ', cut - words)) AS (is_first, part)"""
    counts = phrases.select("lang", col("phrase").alias("part"), "count")
    parts = splits.selectExpr(*_PHRASE_KEYS, "a", "cut", parts_expr)
    parts = materialize(lookup_join(parts, counts, ["lang", "part"], "inner"))

    is_subsumed = 100 * _to_decimal("a") >= subsumption_percent * _to_decimal("count")
    subsumed = parts.where(is_subsumed).select("lang", col("part").alias("phrase"))
    part_counts = max_by("count", "is_first").alias("l"), min_by(
        "count", "is_first"
    ).alias("r")
    score = call_function(
        "div", 2_000_000 * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    return (
        parts.repartition(*_PHRASE_KEYS)
        .join(subsumed, _PHRASE_KEYS, "left_anti")
        .groupBy(*_PHRASE_KEYS, "a", "cut")
        .agg(*part_counts)
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select each language's top rows in salted stages, so no task sorts a whole language."""
    order_by = [desc("score"), desc("a"), "phrase"]
    num_buckets = scored.count() // (top * _MERGE_FAN_IN)
    while num_buckets > 1:
        salted = scored.withColumn("heat", pmod(xxhash64("phrase"), num_buckets))
        scored = top_per_key(salted, ["lang", "heat"], order_by, top, "rank").drop(
            "heat", "rank"
        )
        num_buckets //= _MERGE_FAN_IN
    return top_per_key(scored, ["lang"], order_by, top, "rank")


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20)")
