import zlib
from collections import Counter

import numpy as np
import pytest

from cellwake.llm import language, queries
from cellwake.llm.arrays import mix_bits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    prose,
    read_parquet_rows,
)
from tests.support import table

ALPHABETS = {"aa": "aeiklmn", "el": "αβγδεζη", "oo": "ouklmst", "zh": "的一是不了人我"}


def create_training_examples(spark, num_partitions: int = 1):
    rows = [
        (lang, prose(seed, 80, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(9)
    ]
    invalid_rows = [(None, "unlabelled"), ("xx", None), ("yy", "1 2 3")]
    return table(spark, "lang string, text string", rows + invalid_rows).repartition(
        num_partitions
    )


def profile_by_brute_force(text: str | None) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        return 1 - 2.0 * np.unpackbits(
            mix_bits(32 * ord(letter) + np.arange(32)).view(np.uint8)
        )

    letters = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    trigrams = Counter(
        letters[i - 1 : i + 2] for i, letter in enumerate(letters) if letter != " "
    )
    profile = np.zeros(language.DIMENSIONS)
    for (first, second, third), count in trigrams.items():
        trigram_vector = (
            np.roll(encode_letter(first), 128)
            * np.roll(encode_letter(second), 64)
            * encode_letter(third)
        )
        profile += count.bit_length() * trigram_vector
    return profile


def predictions_by_brute_force(training_rows, texts) -> list[tuple]:
    prototypes = Counter()
    for lang, text in training_rows:
        if lang is not None and (profile := profile_by_brute_force(text)).any():
            prototypes[lang] = prototypes[lang] + profile
    predictions = []
    for profile in map(profile_by_brute_force, texts):
        similarities = {
            lang: profile
            @ prototype
            / np.linalg.norm(profile)
            / np.linalg.norm(prototype)
            for lang, prototype in sorted(prototypes.items())
            if profile.any()
        }
        best_lang = max(similarities, key=similarities.get, default="und")
        predictions.append(
            (best_lang, round(max(0.0, similarities.get(best_lang, 0.0)), 9))
        )
    return predictions


def test_predictions_match_brute_force(spark):
    texts = [
        *(prose(seed, 30, "aeioulmnαβ的一") for seed in range(9)),
        "ka " * 99,
        *EDGE_CASE_TEXTS,
    ]
    prediction_col = language.identify_language(
        "text", language.learn_prototypes(create_training_examples(spark, 3))
    )
    actual = collect_by_doc_id(
        create_documents(spark, texts).withColumn("guess", prediction_col), "guess"
    )
    predictions = [
        (actual[i].lang_pred, round(actual[i].score, 9)) for i in range(len(texts))
    ]
    assert predictions == predictions_by_brute_force(
        create_training_examples(spark).collect(), texts
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_warehouse, tmp_path):
    docs = spark.read.parquet(f"{small_warehouse}/documents.parquet")
    relabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        queries.language_id(spark, str(data_dir))
        for data_dir in (small_warehouse, tmp_path)
    )
    assert collect_by_doc_id(before, "lang_pred", "score") == collect_by_doc_id(
        after, "lang_pred", "score"
    )


def test_filters_by_score_and_language_regardless_of_text_length(spark):
    prototypes = language.learn_prototypes(create_training_examples(spark))
    lengths = (50, 399, 400, 3000)
    scripts = ("абвгдежз", ALPHABETS["el"], ALPHABETS["aa"])
    docs = create_documents(
        spark,
        [prose(0, 999, script)[:length] for script in scripts for length in lengths],
    )
    greek = dict.fromkeys(range(4, 8), "el")
    latin = dict.fromkeys(range(8, 12), "aa")
    assert (
        collect_by_doc_id(language.filter_by_language(docs, prototypes), "lang")
        == greek | latin
    )
    assert language.filter_by_language(docs, prototypes, least_score=0).count() == 12
    filtered_df = language.filter_by_language(
        docs, prototypes, ["el"], score_column="cosine"
    )
    assert (
        collect_by_doc_id(filtered_df.where("cosine > 0.1"), "lang") == greek
        and filtered_df.count() == 4
    )


def test_trains_on_1001_languages_and_breaks_ties_by_label_order(spark):
    rows = [(f"l{i:04}", prose(i // 2, 5)) for i in range(1001)]
    training_df = table(spark, "lang string, text string", rows)
    prototypes = language.learn_prototypes(training_df, dimensions=256)
    predictions_df = training_df.select(
        "lang", language.identify_language("text", prototypes)["lang_pred"]
    )
    assert dict(predictions_df.collect()) == {
        f"l{i:04}": f"l{i - i % 2:04}" for i in range(1001)
    }
    with pytest.raises(ValueError, match="65536 bytes"):
        language.learn_prototypes(create_training_examples(spark), model_bytes=65_535)


def test_classifies_held_out_documents_accurately(spark, warehouse):
    actual = collect_by_doc_id(
        queries.language_id(spark, warehouse), "held_out", "lang_pred", "score"
    )
    rows = read_parquet_rows(warehouse, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id in actual if actual[doc_id][0]} == {
        row["doc_id"] for row in held_out
    }
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for *_, score in actual.values()
    )
    assert (
        np.mean([actual[row["doc_id"]][1] == row["lang"] for row in held_out]) >= 0.98
    )


def test_classifies_full_text_in_any_script_and_drops_unidentified_documents(spark):
    prototypes = language.learn_prototypes(create_training_examples(spark))
    texts = [prose(99, 12, letters).upper() for letters in ALPHABETS.values()]
    texts += [
        prose(98, 300, ALPHABETS["aa"]) + " " + prose(97, 200_000, ALPHABETS["el"])
    ]
    docs = create_documents(
        spark, [*texts, None, "", "12 + 34 😀", prose(0, 99, "абвгдежз"), "да"]
    )
    actual = collect_by_doc_id(
        docs.withColumn("guess", language.identify_language("text", prototypes)),
        "guess",
    )
    assert prototypes.languages == tuple(ALPHABETS)
    assert [actual[i].lang_pred for i in range(5)] == [*ALPHABETS, "el"]
    assert [actual[i] for i in range(5, 8)] == [("und", 0.0)] * 3
    assert sorted(
        collect_by_doc_id(language.filter_by_language(docs, prototypes), "text")
    ) == [0, 1, 2, 3, 4]


def test_prototypes_do_not_depend_on_partitioning(spark):
    single_partition, multi_partition = (
        language.learn_prototypes(create_training_examples(spark, n)) for n in (1, 5)
    )
    assert np.array_equal(single_partition.vectors, multi_partition.vectors)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    prototypes = language.learn_prototypes(
        create_training_examples(spark).where("lang IS NULL")
    )
    docs = create_documents(spark, ["words", "123"])
    assert {
        row[0]
        for row in docs.select(language.identify_language("text", prototypes)).collect()
    } == {("und", 0.0)}
    assert collect_by_doc_id(language.filter_by_language(docs, prototypes), "text") == {
        0: "words"
    }
