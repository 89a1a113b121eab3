"""Toxicity scoring with gradient-boosted trees over a small set of dense text features.

The features use a lexicon made of a short list of insults plus the words and stems that the labels
associate with toxic texts. To prevent target leakage, examples are split into folds and each is
featurized with an out-of-fold lexicon. One fold is also held out from tree training and used to
calibrate the output probability with isotonic regression.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from cellwake.llm.arrays import mix_bits
from cellwake.llm.batches import map_text_batches, apply_text_udf, encode_utf8
from cellwake.llm.words import Words
from cellwake.operators.skew import lookup_join, salted_join
from cellwake.workspace import materialize

MAX_EXAMPLES = 30_000

# Common English insults, treated as toxic regardless of the labels.
INSULTS = """asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot imbecile jackass
    jerk loser lowlife moron nitwit scum scumbag stupid"""

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous
    votre tú usted ustedes vosotros"""

# Leetspeak characters used to evade filters, and the letters they replace.
_STAND_INS = b"013457@$*"
_STOOD_FOR = b"oieastasu"

_SEPARATORS = bytes(
    b for b in range(128) if not chr(b).isalnum() and b not in _STAND_INS
)
_COUNTED_CHARACTERS = (
    string.ascii_uppercase.encode(),
    b"!?",
    string.punctuation.encode(),
)
_STEM_BYTES = 5
_STRENGTH_TIERS = (0.6, 0.8, 0.9, 0.96)
_TOP_WORD_COUNT = 3
_NEARBY_WORDS = 3
_NUM_FOLDS = 5
# Larger lexicons are joined rather than collected, with identical features. A term takes 32 bytes.
_MOST_SHIPPED_TERMS = 2**18


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their strengths: the smoothed toxic rate of the texts containing each term.

    Row ``f`` of ``strengths`` excludes the examples in fold ``f``; the last row uses all examples.
    """

    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, entries: Iterable) -> "Lexicon":
        """Build a lexicon from rows with ``term`` and ``strengths``. Duplicates are allowed."""
        strengths_by_term = {entry["term"]: entry["strengths"] for entry in entries}
        strengths = (
            np.array(list(strengths_by_term.values()), np.float32)
            .reshape(-1, _NUM_FOLDS + 1)
            .T
        )
        # Prevent leakage: hide a term from a fold if it only qualifies through that fold's examples.
        strengths[strengths < _STRENGTH_TIERS[0]] = 0
        return cls(np.array(list(strengths_by_term), np.int64), strengths)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. If ``trees`` is None, it predicts ``toxic_share`` for every text."""

    toxic_share: float
    lexicon: DataFrame | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        Texts are never truncated, and a long one needs tens of times its size in memory.
        Null text is scored as empty.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.toxic_share).alias("score"))
        featurized = _featurize(
            docs.withColumn("fold", lit(_NUM_FOLDS)), "doc_id", self.lexicon
        )
        return self.calibration.transform(
            _predict_probability(self.trees, featurized)
        ).select("doc_id", "score")


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; labels other than 0 or 1 are ignored. Duplicate texts
    are merged into one example, which is toxic if any of them is. Unless both classes are present,
    the model predicts a constant: the only class, or 0 if there are no examples. The lexicon keeps
    every qualifying term, with no size limit.
    """
    valid_labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id").groupBy("text")
    fold = pmod(xxhash64("text"), _NUM_FOLDS).cast("int")
    examples = materialize(
        texts.agg(F.max("toxic").alias("toxic")).withColumn("fold", fold)
    )

    toxic_rate, train_count = examples.agg(
        avg("toxic"), count_if(expr("fold > 0"))
    ).first()
    if not train_count or toxic_rate in (0, 1):
        return ToxicityModel(toxic_rate or 0.0)
    lexicon = _learn_lexicon(examples)
    featurized = materialize(_featurize(examples, "toxic", lexicon))
    # The capped sample is only a few megabytes. One sorted partition makes training deterministic.
    train_df = (
        featurized.where("fold > 0")
        .coalesce(1)
        .sortWithinPartitions("features", "toxic")
    )
    classifier = GBTClassifier(
        labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, maxBins=128
    )
    gbt_model = classifier.setSeed(0).fit(train_df)

    # Endpoints keep the calibration curve increasing even if the held-out fold has only one class.
    endpoints = docs.sparkSession.range(2).selectExpr(
        "double(id) AS vote", "int(id) AS toxic"
    )
    calibration_df = (
        _predict_probability(gbt_model, featurized.where("fold = 0"))
        .select("vote", "toxic")
        .union(endpoints)
    )
    isotonic = IsotonicRegression(
        featuresCol="vote", labelCol="toxic", predictionCol="score"
    )
    return ToxicityModel(toxic_rate, lexicon, gbt_model, isotonic.fit(calibration_df))


def extract_features(
    texts: list[bytes], folds: list[int], lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, using each text's out-of-fold lexicon."""
    raw_words, words = _tokenize(texts)
    text_indices, (hashes, stems) = words.owners, _hash_terms(words)
    word_counts = np.maximum(words.counts, 1)

    def density(selector: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selector], minlength=len(texts)) / word_counts

    strength = _is_listed(hashes, INSULTS).astype(np.float32)
    for terms in (hashes, stems):
        lexicon_indices = (
            pc.index_in(terms, pa.array(lexicon.terms)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(lexicon_indices >= 0)
        learned_strength = lexicon.strengths[
            np.take(folds, text_indices[matched]), lexicon_indices[matched]
        ]
        strength[matched] = np.maximum(strength[matched], learned_strength)

    # Trees break split ties by feature order, so start with those that text length does not dilute.
    features, hits = {}, np.flatnonzero(strength)
    hits = hits[np.lexsort((-strength[hits], text_indices[hits]))]
    ranks = np.arange(len(hits)) - np.searchsorted(
        text_indices[hits], text_indices[hits]
    )
    for rank in range(_TOP_WORD_COUNT):
        rank_hits = hits[ranks == rank]
        features[f"strongest_{rank + 1}"] = np.bincount(
            text_indices[rank_hits], strength[rank_hits], len(texts)
        )
    features |= {
        f"density_{tier}": density(strength >= tier) for tier in _STRENGTH_TIERS
    }

    is_second_person = _is_listed(hashes, SECOND_PERSON_PRONOUNS)
    strong_hits = np.flatnonzero(strength >= _STRENGTH_TIERS[1])
    context_windows = (
        strong_hits[:, None] + np.arange(-_NEARBY_WORDS, _NEARBY_WORDS + 1)
    ).clip(
        words.bounds[text_indices[strong_hits], None],
        words.bounds[text_indices[strong_hits] + 1, None] - 1,
    )
    features["second_person"] = density(is_second_person)
    features["aimed_at_reader"] = density(
        strong_hits[is_second_person[context_windows].any(axis=1)]
    )

    raw_bytes, normalized_bytes = (
        np.frombuffer(tokens.joined, np.uint8) for tokens in (raw_words, words)
    )
    is_letter = (raw_bytes >= ord("a")) & (raw_bytes <= ord("z"))
    obfuscated = np.flatnonzero(
        (raw_bytes != normalized_bytes)
        & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
    )
    features["obfuscated"] = density(
        np.unique(words.starts.searchsorted(obfuscated, "right") - 1)
    )

    for name, chars in zip(
        ("capitals", "outbursts", "punctuation"), _COUNTED_CHARACTERS
    ):
        counts = [len(text) - len(text.translate(None, chars)) for text in texts]
        features[name] = np.array(counts) / word_counts
    return features | {"log_words": np.log1p(words.counts)}


def _featurize(rows: DataFrame, passthrough_col: str, lexicon: DataFrame) -> DataFrame:
    """Return ``passthrough_col``, ``fold`` and a ``features`` vector for each row's ``text``."""
    rows, local_lexicon, entries_col = (
        rows.select(passthrough_col, "fold", "text"),
        None,
        lit(None).cast("int"),
    )
    if lexicon.count() <= _MOST_SHIPPED_TERMS:
        local_lexicon = Lexicon.of(lexicon.collect())
    else:
        rows = _join_lexicon_entries(rows, lexicon)
        entries_col = col("entries")

    def featurize_batch(texts, folds, entries):
        batch_lexicon = local_lexicon or Lexicon.of(
            entry for row_entries in entries for entry in row_entries or ()
        )
        return [
            list(
                np.column_stack(
                    list(extract_features(texts, folds, batch_lexicon).values())
                )
            )
        ]

    values = apply_text_udf(
        featurize_batch, "values array<double>", "text", "fold", entries_col
    )["values"]
    return rows.select(
        passthrough_col, "fold", array_to_vector(values).alias("features")
    )


def _join_lexicon_entries(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the lexicon ``entries`` for the terms in each row's text, without a broadcast."""
    rows = rows.withColumn("digest", sha2(encode_utf8("text"), 256))
    terms = materialize(_explode_distinct_terms(rows.select("text", "digest")))
    entries = collect_set(struct("term", "strengths")).alias("entries")
    entries_by_digest = (
        lookup_join(terms, lexicon, ["term"], "inner").groupBy("digest").agg(entries)
    )
    return salted_join(rows, materialize(entries_by_digest), ["digest"], "left")


def _predict_probability(
    gbt_model: GBTClassificationModel, featurized: DataFrame
) -> DataFrame:
    return gbt_model.transform(featurized).withColumn(
        "vote", vector_to_array("probability")[1]
    )


def _learn_lexicon(examples: DataFrame) -> DataFrame:
    """Compute out-of-fold and overall strengths, and materialize terms reaching the lowest tier."""

    def out_of_fold_strength(fold: int) -> Column:
        is_other_fold = col("fold") != fold
        return count_if(is_other_fold & (col("toxic") == 1)) / (
            count_if(is_other_fold) + 1
        )

    strengths = array(*map(out_of_fold_strength, range(_NUM_FOLDS + 1))).alias(
        "strengths"
    )
    term_strengths = _explode_distinct_terms(examples).groupBy("term").agg(strengths)
    return materialize(
        term_strengths.where(array_max("strengths") >= _STRENGTH_TIERS[0])
    )


def _explode_distinct_terms(rows: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per distinct ``term``, keeping the other columns."""
    passthrough_schema = rows.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def extract_terms(texts, batch):
        _, words = _tokenize(texts)
        pairs = pa.table(
            {
                "term": np.concatenate(_hash_terms(words)),
                "text": np.tile(words.owners, 2),
            }
        )
        distinct = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
        terms, text_indices = (
            distinct[name].combine_chunks() for name in pairs.column_names
        )
        return terms, *(batch[name].take(text_indices) for name in passthrough_cols)

    return map_text_batches(
        rows, extract_terms, f"term long, {passthrough_schema.toNullable().toDDL()}"
    )


def _tokenize(texts: list[bytes]) -> tuple[Words, Words]:
    """Return the lowercased words before and after leetspeak normalization."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    raw_words = Words.of(lowercased, _SEPARATORS)
    normalized = raw_words.joined.translate(bytes.maketrans(_STAND_INS, _STOOD_FOR))
    return raw_words, replace(raw_words, joined=normalized)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the stem hashes."""
    return words.hashes().view(np.int64), mix_bits(
        words.leading_bytes(_STEM_BYTES)
    ).view(np.int64)


def _is_listed(hashes: np.ndarray, listed: str) -> np.ndarray:
    listed_hashes, _ = _hash_terms(Words.of([listed.encode()]))
    return pc.is_in(hashes, pa.array(listed_hashes)).to_numpy(zero_copy_only=False)
