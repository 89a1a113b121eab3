"""Group spelling variants under their canonical form using finite-state composition.

Word pairs at edit distance 1 are the paths of the vocabulary's minimal acceptor composed with a
one-edit transducer and then with itself. The vocabulary is too large for a single task, so the
automaton is partitioned at its initial state. Two words with the same first letter form a path in
the sub-automaton reached through that letter's arc. If the edit is at the first letter, they share
a suffix instead, and the same holds for the reversed acceptor (Mihov and Schulz, "Fast
approximate search in large dictionaries", 2004). Oversized partitions are split recursively.
Tasks then minimise, compose and enumerate one partition at a time.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    ifnull,
    inline,
    length,
    lit,
    regexp_extract_all,
    reverse,
    split,
    struct,
    when,
    zip_with,
)

from cellwake.functions.collation import lower_ascii
from cellwake.llm.automata import (
    iter_accepted_pairs,
    compose,
    build_minimal_acceptor,
    one_edit,
)
from cellwake.llm.batches import parse_arrow_schema
from cellwake.operators.skew import lookup_join, get_shuffle_partitions
from cellwake.workspace import materialize

MIN_WORD_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
WORDS_PER_PARTITION = 4096

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"

# Words in a partition share a prefix (head) and suffix (tail). Its acceptor reads only the middle.
_PARTITION_KEYS = ["head", "tail"]


def extract_words(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each run of at least ``shortest`` Latin-1 letters.

    Only A to Z are lower-cased. Input rows are not deduplicated, and a null text yields no words.
    Texts of any length are processed without a shuffle.
    """
    tokens = regexp_extract_all("text", lit(f"{_LETTER_PATTERN}{{{shortest},}}"), 0)
    words = docs.select("doc_id", explode(tokens).alias("word"))
    return words.withColumn("word", lower_ascii(col("word")))


def group_spelling_variants(
    occurrences: DataFrame,
    shortest: int = MIN_WORD_LENGTH,
    least: int = MIN_COUNT,
    dominance: int = DOMINANCE_RATIO,
    partition_size: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return one row per ``word`` with at least ``shortest`` code points and ``least`` occurrences.

    ``n`` is the word's count, and ``n_near`` counts the words one code point insertion, deletion or
    substitution away. The most frequent of these (ties broken by code point order) is the word's
    ``form`` if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    The chain of forms ends at ``root``, the group label. Null words and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    counts = occurrences.where(length("word") >= shortest).groupBy("word").count()
    vocabulary = materialize(counts.toDF("word", "n").where(col("n") >= least))

    symmetric_pairs = find_single_edit_pairs(vocabulary, partition_size).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    candidate = struct(
        -col("other_n"), col("other").alias("form"), expr("other_n AS form_n")
    )
    best_candidate = F.min(when(col("other_n") >= dominance * col("n"), candidate))
    words = symmetric_pairs.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    words = words.agg(count("other").alias("n_near"), best_candidate.alias("best"))
    words = materialize(words.select("word", "best.form", "n", "n_near", "best.form_n"))

    with_roots = words.join(_resolve_roots(words), "word", "left").withColumn(
        "root", ifnull("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_single_edit_pairs(
    vocabulary: DataFrame, partition_size: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Find unique pairs at edit distance 1 in a materialized table of distinct ``word`` and ``n``.

    Returns ``word``, ``n``, ``other`` and ``other_n``. ``partition_size`` limits the words per
    acceptor, unless they all differ only at the same position. It never affects the result.
    """
    schema = parse_arrow_schema(_PAIRS_SCHEMA)

    def enumerate_pairs(key: tuple, partition: pa.Table) -> pa.Table:
        prefix, suffix = (part.as_py() for part in key)
        counts = dict(zip(partition["middle"].to_pylist(), partition["n"].to_pylist()))
        middles = sorted(counts)
        acceptor = build_minimal_acceptor(middles)
        pairs = np.fromiter(
            iter_accepted_pairs(compose(acceptor, one_edit, acceptor)), (int, 2)
        )
        words = pa.array([prefix + middle + suffix for middle in middles])
        word_counts = pa.array([counts[middle] for middle in middles])
        return pa.table(
            [
                column.take(indices)
                for indices in pairs.T
                for column in (words, word_counts)
            ],
            schema=schema,
        )

    # Rows are small but CPU-intensive, so Spark must not coalesce partitions by size.
    num_partitions = get_shuffle_partitions(vocabulary.sparkSession)
    partitioned = partition_by_affixes(vocabulary, partition_size).repartition(
        num_partitions, *_PARTITION_KEYS
    )
    return (
        partitioned.groupBy(*_PARTITION_KEYS)
        .applyInArrow(enumerate_pairs, _PAIRS_SCHEMA)
        .distinct()
    )


def partition_by_affixes(vocabulary: DataFrame, partition_size: int) -> DataFrame:
    """Split words into ``head``, ``middle`` and ``tail`` so single-edit pairs share a partition.

    The middles of such a pair share a prefix, share a suffix, or have at most one letter each.
    """
    # Materialize so that Spark's constant folding does not eliminate the join key.
    pending = materialize(
        vocabulary.selectExpr("'' AS head", "word AS middle", "'' AS tail", "n")
    )
    completed = []
    while not (
        oversized := materialize(_find_oversized_partitions(pending, partition_size))
    ).isEmpty():
        completed.append(lookup_join(pending, oversized, _PARTITION_KEYS, "left_anti"))
        to_split = lookup_join(pending, oversized, _PARTITION_KEYS, "inner")
        to_split = to_split.select(
            inline(array(_extend_affixes("same_head", "same_tail"))), "n"
        )
        completed.append(to_split.where(length("middle") <= 1))
        next_splits = inline(
            array(_extend_affixes("1", "0"), _extend_affixes("0", "1"))
        )
        pending = materialize(
            to_split.where("middle != ''").select(next_splits, "n").distinct()
        )
    return reduce(DataFrame.unionByName, completed, pending)


def _find_oversized_partitions(words: DataFrame, partition_size: int) -> DataFrame:
    """Return oversized partitions with the common prefix and suffix lengths of their middles."""

    def common_prefix_length(text: Column) -> Column:
        min_max_chars = (split(agg_func(text), "") for agg_func in (F.min, F.max))
        return (
            array_position(
                zip_with(*min_max_chars, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        )

    middle = col("middle")
    prefix_len = common_prefix_length(middle)
    suffix_len = F.least(
        common_prefix_length(reverse(middle)), F.min(length(middle)) - prefix_len
    )
    stats = words.groupBy(*_PARTITION_KEYS).agg(count("*"), prefix_len, suffix_len)
    stats = stats.toDF(*_PARTITION_KEYS, "size", "same_head", "same_tail")
    return stats.where(col("size") > partition_size)


def _extend_affixes(prefix_len: str, suffix_len: str) -> Column:
    """Move a prefix and a suffix of the given lengths from ``middle`` to ``head`` and ``tail``."""
    return expr(f"""struct(
        head || left(middle, int({prefix_len})) AS head,
        substr(middle, int({prefix_len}) + 1, int(length(middle) - {prefix_len} - {suffix_len})) AS middle,
        right(middle, int({suffix_len})) || tail AS tail)""")


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the final ``root`` of each word that has a ``form``, using pointer doubling."""
    roots = words.where("form IS NOT NULL").select("word", col("form").alias("root"))
    while True:
        joined = materialize(
            lookup_join(roots, roots.toDF("root", "further"), ["root"])
        )
        roots = joined.select("word", ifnull("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
