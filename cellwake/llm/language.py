"""Language identification with hyperdimensional trigram profiles.

Each letter maps to a fixed random sign vector. A trigram is encoded by rotating its three letter
vectors by position and multiplying them (binding). A text's profile is the sum of its trigram
vectors (bundling), and a language's prototype is the sum of its text profiles. The predicted
language is the one whose prototype has the highest cosine similarity to the profile (Joshi, Halseth
and Kanerva, "Language geometry using random indexing", 2016). Texts are never shuffled: training
shuffles only one vector per language and task.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
)

from cellwake.llm.arrays import mix_bits
from cellwake.llm.batches import map_text_batches, apply_text_udf
from cellwake.workspace import materialize

UNDETERMINED = "und"
DIMENSIONS = 2048
MODEL_BYTES = 2**28
# Cosine similarity between unrelated profiles is around 0, with a standard deviation of 0.022.
MIN_SCORE = 0.06

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_TRIGRAMS_PER_TILE = 512


@dataclass(frozen=True)
class Prototypes:
    """Sorted language labels and the unit-length prototype vector for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(
    examples: DataFrame, dimensions: int = DIMENSIONS, model_bytes: int = MODEL_BYTES
) -> Prototypes:
    """Train one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. The
    sums are integers, so the result does not depend on partitioning.

    Every task needs all prototypes, so their size is checked before collecting them and a
    ``ValueError`` is raised if it exceeds ``model_bytes``. The default fits 16,384 languages, twice
    the number that have an ISO code.
    """

    def sum_profiles_by_language(texts, batch):
        encoded = batch["lang"].dictionary_encode()
        sums = _sum_text_profiles(texts, encoded.indices.to_numpy(), dimensions)
        return encoded.dictionary, list(sums.astype(np.int64))

    labelled = examples.select("lang", "text").where("lang IS NOT NULL")
    partial_sums = map_text_batches(
        labelled, sum_profiles_by_language, "lang string, sums array<long>"
    )
    grouped = partial_sums.select("lang", posexplode("sums")).groupBy("lang", "pos")
    ordered_totals = sort_array(collect_list(struct("pos", "total")))["total"]
    vectors = (
        grouped.agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(ordered_totals.alias("vector"))
    )
    prototypes = materialize(vectors.where("exists(vector, x -> x != 0)"))
    if (size := prototypes.count() * dimensions * 8) > model_bytes:
        raise ValueError(
            f"lang has so many values that their prototypes take {size} bytes"
        )
    prototypes = prototypes.toArrow().sort_by("lang")
    sums = prototypes["vector"].combine_chunks().flatten().to_numpy()
    matrix = sums.astype(np.float64).reshape(-1, dimensions)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return Prototypes(tuple(prototypes["lang"].to_pylist()), matrix)


def identify_language(text: Column | str, prototypes: Prototypes) -> Column:
    """Predict the language as a struct of ``lang_pred`` and ``score`` (cosine similarity, 0 to 1).

    Ties go to the first language in sorted order. Returns ``und`` with score 0 if the text is null
    or has no letters, or if ``prototypes`` is empty. Texts are never truncated, and processing one
    takes about 40 times its size in memory.
    """

    def predict_batch(texts):
        if not prototypes.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = _sum_text_profiles(
            texts, np.arange(len(texts)), prototypes.vectors.shape[1]
        )
        profiles = profiles.astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1)
        similarities = (
            np.einsum("td,ld->tl", profiles, prototypes.vectors)
            / norms.clip(1)[:, None]
        )
        labels = np.array([*prototypes.languages, UNDETERMINED], object)
        best_idx = np.where(norms > 0, similarities.argmax(axis=1), -1)
        return labels[best_idx], similarities.max(axis=1).clip(0, 1)

    return apply_text_udf(predict_batch, "lang_pred string, score double", text)


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    least_score: float = MIN_SCORE,
    score_column: str | None = None,
) -> DataFrame:
    """Filter documents by predicted language and set ``lang`` to the prediction.

    Keeps documents in ``languages``, or in any trained language by default. Texts that have no
    letters or score below ``least_score`` are dropped regardless of length. If ``score_column`` is
    given, that column is added or replaced. If ``prototypes`` is empty, every text with a letter is
    labelled ``und`` with score 0 and the score threshold is not applied.
    """
    temp_column = "_" * (1 + max(map(len, docs.columns)))
    # The generator blocks predicate pushdown, so the UDF runs once per text instead of twice.
    predictions = docs.withColumn(
        temp_column, explode(array(identify_language("text", prototypes)))
    )
    lang = col(temp_column)["lang_pred"]
    score = col(temp_column)["score"]
    condition = col("text").rlike(r"\p{L}")
    if prototypes.languages:
        condition &= score >= least_score
    if languages is not None:
        condition &= lang.isin(list(languages))
    output_columns = {"lang": lang} | ({score_column: score} if score_column else {})
    return predictions.where(condition).withColumns(output_columns).drop(temp_column)


def _sum_text_profiles(
    texts: list[bytes], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum text profiles by group id.

    Term frequency is log-scaled: a trigram's weight grows by one each time its count in the text
    doubles, so repeated lines do not dominate. Trigrams are indexed in order of first appearance
    and processed in tiles, so a tile of rare trigrams touches only a few texts.
    """
    text_ids, codes = _extract_trigrams(texts)
    encoded = pa.array(codes).dictionary_encode()
    unique_codes = encoded.dictionary.to_numpy()
    trigram_ids = encoded.indices.to_numpy().astype(np.int64)
    pairs, counts = np.unique(trigram_ids * len(texts) + text_ids, return_counts=True)
    trigram_idx, text_idx = np.divmod(pairs, len(texts))
    group_idx = group_ids[text_idx]
    pair_weights = np.frexp(counts)[1]

    sums = np.zeros((group_ids.max() + 1, dimensions), np.float32)
    for start in range(0, len(unique_codes), _TRIGRAMS_PER_TILE):
        tile = _encode_trigrams(
            unique_codes[start : start + _TRIGRAMS_PER_TILE], dimensions
        )
        pair_slice = slice(*np.searchsorted(trigram_idx, [start, start + len(tile)]))
        group_mask = np.bincount(group_idx[pair_slice], minlength=len(sums)) > 0
        flat_idx = (
            (np.cumsum(group_mask) - 1)[group_idx[pair_slice]] * len(tile)
            + trigram_idx[pair_slice]
            - start
        )
        weights = np.bincount(
            flat_idx, pair_weights[pair_slice], group_mask.sum() * len(tile)
        )
        sums[group_mask] += weights.astype(np.float32).reshape(-1, len(tile)) @ tile
    return sums


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed code points of the trigram centred on each letter.

    Non-letter characters are treated as spaces.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points))
        if chr(code_point).isalpha()
    ]
    symbol_lookup = np.full(code_points.max() + 1, _SPACE)
    symbol_lookup[letters] = letters
    symbols = symbol_lookup[code_points]
    codes = (
        symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
    ) << _CODE_POINT_BITS | symbols[2:]
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in padded])[1:-1]
    is_letter = symbols[1:-1] != _SPACE
    return text_ids[is_letter], codes[is_letter]


def _encode_trigrams(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as sign vectors, using XOR on packed bits to multiply the signs."""
    lanes = np.arange(-(-dimensions // 64))
    packed = np.zeros((len(codes), len(lanes)), np.uint64)
    for position in range(3):
        letters = codes >> position * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1
        packed ^= np.roll(
            mix_bits(letters[:, None] * len(lanes) + lanes), position, axis=1
        )
    bits = np.unpackbits(packed.view(np.uint8), axis=1, count=dimensions).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)
