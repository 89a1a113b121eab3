"""Mixing sources to target weights by Pareto order sampling, in built-in functions only.

A source first gives as many whole copies of all its documents as fit its target. The rest is a
sample of fixed size, measured in words: documents are ranked by random odds divided by their
inclusion odds, and taken in that order (Rosén, "On sampling with probability proportional to
size", 1997). Only ids and sizes are shuffled, and no source is ever sorted as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cellwake.llm.corpus import join_documents, deduplicate_by_id
from cellwake.operators.skew import salted_join
from cellwake.operators.sweep import running
from cellwake.workspace import materialize

WEIGHT_CYCLE = (5, 2, 1)
MAX_COPIES = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Log ranks are cut into bands this narrow; none is expected to hold over 1/1024 of a source.
_BANDS_PER_UNIT = 256
_ALWAYS_SAMPLED_LOG_RANK = -1e6


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Store the ``doc_id``, ``source`` and ``size`` in words of one row per id; null has none."""
    size = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    return materialize(
        deduplicate_by_id(docs).select("doc_id", "source", size.alias("size"))
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Give each ``source``, in code point order with null last, the next ``weight`` of a cycle."""
    sources = sizes.select("source").distinct()
    sources = sources.withColumns({"is_null": isnull("source"), "place": lit(1)})
    numbered = running(sources, ["is_null", "source"], sums=["place"])
    turn = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(lit(list(cycle)), turn).alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Divide ``share`` of all words among the sources by weight: each ``source`` and ``target``.

    A target stops at ``max_copies`` times its source's size, and the excess is divided again. Null
    is a source like any other, and a source without a weight gets nothing.
    """
    limits = (
        _add_stratum_key(sizes)
        .groupBy("stratum")
        .agg((max_copies * F.sum("size")).alias("limit"))
    )
    weighted = limits.join(_add_stratum_key(weights), "stratum", "left").fillna(
        0, "weight"
    )
    sources = materialize(weighted.select("stratum.source", "limit", "weight"))

    words_per_weight = 0.0
    while True:
        offered = col("weight") * words_per_weight
        is_full = offered >= col("limit")
        in_full = zeroifnull(F.sum(when(is_full, col("limit"))))
        open_weight = F.sum(when(~is_full, col("weight")))
        left = F.sum("limit") / max_copies * share - in_full
        raised = sources.agg(try_divide(left, open_weight)).first()[0]
        if raised is None or raised <= words_per_weight:
            return sources.select(
                "source", least(offered, col("limit")).alias("target")
            )
        words_per_weight = raised


def sample_copy_counts(
    sizes: DataFrame,
    targets: DataFrame,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the whole ``copies`` of each document in the mix.

    A document's chance of a further copy is proportional to its ``preference``. By default that is
    the logarithm of its size, which makes stubs rarer without favouring books much. A source's
    words miss its target by at most half a document. The draw depends on ``doc_id`` and ``seed``
    alone, so reruns agree; equal ranks go by id.
    """
    preference = log1p("size") if preference is None else preference
    docs = _add_stratum_key(
        sizes.select("doc_id", "source", "size", preference.alias("preference"))
    )
    totals = docs.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums do not depend on the order of adding.
        expr(
            "double(sum(CAST(preference * size AS decimal(28, 6)))) AS preferred_size"
        ),
    )
    plans = totals.join(_add_stratum_key(targets).drop("source"), "stratum")
    plans = plans.withColumn(
        "whole", zeroifnull(floor(try_divide("target", "source_size")))
    )
    plans = materialize(plans.withColumn("rest", expr("target - whole * source_size")))

    chance = try_divide(col("rest") * col("preference"), "preferred_size")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    log_rank = when(chance >= 1, _ALWAYS_SAMPLED_LOG_RANK).when(
        chance > 0, _log_odds(uniform) - _log_odds(chance)
    )
    ranked = salted_join(docs, plans, ["stratum"]).withColumn("log_rank", log_rank)
    drawn = _select_by_rank(materialize(ranked))
    copies = col("whole") + col("drawn").cast("long")
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0
) -> DataFrame:
    """``draw_copies`` for documents and a ``weight`` per ``source``, by default cyclic ones."""
    sizes = compute_document_sizes(docs)
    weights = (
        assign_cyclic_weights(sizes)
        if weights is None
        else weights.select("source", "weight")
    )
    return sample_copy_counts(sizes, compute_source_targets(sizes, weights, share))


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document once for each of its ``copies``. ``copy_no``, from 1, is added or replaced."""
    taken = plan.where("copies > 0").select("doc_id", "copies")
    number = explode(sequence(lit(1), "copies")).alias("copy_no")
    copies = join_documents(deduplicate_by_id(docs), taken, "inner").select(
        "document", number
    )
    numbered = col("document").withField("copy_no", col("copy_no"))
    return copies.select(numbered.alias("document")).select("document.*")


def _select_by_rank(ranked: DataFrame) -> DataFrame:
    """Mark as ``drawn`` each source's first documents, whose words come nearest to its ``rest``.

    The totals of narrow bands of ranks settle all bands but the one in which the sample ends.
    Only the documents of that band are sorted.
    """
    ranked = ranked.withColumn("band", floor(col("log_rank") * _BANDS_PER_UNIT))
    band = ["stratum", "band"]
    eligible = ranked.where("band IS NOT NULL")
    bands = eligible.groupBy(*band, "rest").agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("stratum").orderBy("band"))
    bands = bands.withColumn("before", through - col("words")).where("before < rest")
    ends = bands.groupBy("stratum").agg(F.max(struct("band", "before")).alias("last"))
    placed = salted_join(ranked, materialize(ends), ["stratum"], "left")

    is_last = expr("(band = last.band) IS TRUE")
    settled = placed.where(~is_last).withColumn(
        "drawn", expr("(band < last.band) IS TRUE")
    )
    through = F.sum("size").over(
        Window.partitionBy(*band).orderBy("log_rank", "doc_id")
    )
    fits = col("last.before") + through - col("size") / 2 < col("rest")
    return settled.unionByName(placed.where(is_last).withColumn("drawn", fits))


def _add_stratum_key(rows: DataFrame) -> DataFrame:
    """Add ``stratum``, a join key for the source under which null equals null."""
    return rows.withColumn("stratum", struct("source"))


def _log_odds(chance: Column) -> Column:
    return log(chance / (1 - chance))
