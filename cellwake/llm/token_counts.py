"""Token statistics computed from an exact histogram of document lengths.

Texts are tokenized map-side, and only one count per distinct length is shuffled. All statistics
are then derived from cumulative sums in descending length order, without rescanning the texts.
"""

import base64
import os
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, when, zeroifnull

from cellwake.llm.batches import encode_utf8
from cellwake.operators.sweep import running
from cellwake.workspace import materialize

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long whitespace runs overflow the encoder's stack, so they are encoded separately.
_MIN_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_MIN_LONG_WHITESPACE_CHARS},}})(?!\P{{White_Space}})"


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default the one in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def compute_token_counts(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row.

    Null text has zero tokens, and special tokens are encoded as ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [
            tiktoken.Encoding(
                "bpe", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"\s+")
        ]

        def count_text_tokens(text: str) -> int:
            parts = (
                regex.split(_LONG_WHITESPACE_PATTERN, text)
                if len(text) >= _MIN_LONG_WHITESPACE_CHARS
                else [text]
            )
            return sum(
                len(encoders[i % 2].encode_ordinary(part))
                for i, part in enumerate(parts)
            )

        for texts in batches:
            counts = [
                count_text_tokens(text.as_py().decode(errors="replace"))
                for text in texts
            ]
            yield pa.array(counts, pa.int64())

    return docs.select("doc_id", count_tokens(encode_utf8("text")).alias("n_tokens"))


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its document count as ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are totals over documents of this length or longer.
    ``quantile`` is the fraction of documents of this length or shorter, and ``truncated_tokens`` is
    the corpus size after truncating every document to this length. ``total_docs`` and
    ``total_tokens`` are the same in every row.
    """
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    tokens = col("n_tokens") * col("n_docs")
    sweep_cols = {"shortness": -col("n_tokens"), "docs_at_least": col("n_docs")}
    cumulative = running(
        counts.withColumns(sweep_cols | {"tokens_at_least": tokens}),
        ["shortness"],
        sums=["docs_at_least", "tokens_at_least"],
    )
    total_docs, total_tokens = counts.agg(F.sum("n_docs"), F.sum(tokens)).first()
    totals = {"total_docs": total_docs, "total_tokens": total_tokens}
    cumulative = cumulative.withColumns(
        {name: lit(value).cast("long") for name, value in totals.items()}
    )
    return cumulative.drop("shortness").selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the ``truncated_docs`` and the corpus-wide ``kept_tokens`` per ``context_limit``."""
    exploded = histogram.withColumn("context_limit", explode(lit(list(limits))))
    exceeds_limit = col("n_tokens") > col("context_limit")
    long_docs, long_doc_tokens = (
        zeroifnull(F.max(when(exceeds_limit, col(name))))
        for name in ("docs_at_least", "tokens_at_least")
    )
    kept_tokens = (
        F.max("total_tokens") - long_doc_tokens + col("context_limit") * long_docs
    )
    return exploded.groupBy("context_limit").agg(
        long_docs.alias("truncated_docs"), kept_tokens.alias("kept_tokens")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative document fraction reaches each ``share``."""
    exploded = histogram.withColumn(
        "share", explode(lit([Decimal(str(x)) for x in probabilities]))
    )
    candidates = exploded.where(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    by_share = candidates.groupBy(col("share").cast("double").alias("share"))
    return by_share.agg(F.min("n_tokens").alias("n_tokens"))
