import re
import string
import zlib

import numpy as np
import pytest

from cellwake.llm import queries, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    replace_random_words,
    prose,
    read_parquet_rows,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_predicts_held_out_labels(spark, large_warehouse):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, large_warehouse),
        "held_out",
        "score",
        "predicted",
    )
    assert len(predictions) == len(read_parquet_rows(large_warehouse, "documents"))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = [
        row
        for row in read_parquet_rows(large_warehouse, "labels")
        if predictions[row["doc_id"]][0]
    ]
    toxic, scores = np.array(
        [(row["toxic"], predictions[row["doc_id"]][1]) for row in labels]
    ).T
    # Some texts labelled toxic are junk that contains no abusive words.
    assert (
        np.mean(scores[toxic == 1] >= 0.5) >= 0.9
        and np.mean(toxic[scores >= 0.5]) >= 0.95
    )
    assert np.mean((scores - toxic) ** 2) <= 0.01


def test_learns_new_insults_by_stem_and_detects_them_at_end_of_long_texts(spark):
    # "Grawlix" and its variants are synthetic insults.
    def append_insults(text: str, seed: int) -> str:
        return f"{text} grawlix{prose(seed, 1)}, Grawlix{prose(seed + 1, 1)}"

    def make_filler(seed: int, word_count: int) -> str:
        return prose(seed, word_count, "ab")

    texts = [make_filler(n, 10 + n % 70) for n in range(300)]
    texts = [
        append_insults(text, n) if n % 4 == 0 else f"{text} a, B"
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.train(
        create_documents(spark, texts),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=250,
    )
    unseen_texts = [
        append_insults(make_filler(-1, 40), 900),
        append_insults(make_filler(-2, 200_000), 901),
        make_filler(-3, 40),
    ]
    scores = collect_by_doc_id(
        model.score(create_documents(spark, unseen_texts + EDGE_CASE_TEXTS)), "score"
    )
    assert scores[0] > 0.5 and scores[1] > 0.5
    assert (
        all(0 <= scores[n] < 0.5 for n in range(2, len(scores)))
        and scores[3] == scores[4]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_score_is_constant_without_both_classes(spark, labels, score):
    docs = create_documents(spark, ["one", "two", None])
    model = toxicity.train(docs, table(spark, LABELS_SCHEMA, labels))
    assert collect_by_doc_id(model.score(docs), "score") == {
        0: score,
        1: score,
        2: score,
    }


def test_features_capture_obfuscation_shouting_and_second_person_targeting():
    # The abusive text is synthetic test data.
    texts = [b"YOU 1d10t!!", b"idiot is a word you", b"in 2015"]
    empty_lexicon = toxicity.Lexicon(
        np.array([], np.int64), np.zeros((6, 0), np.float32)
    )
    features = toxicity.extract_features(texts, [0, 0, 0], empty_lexicon)
    assert features["density_0.9"].tolist() == [0.5, 0.2, 0]
    assert features["aimed_at_reader"].tolist() == [0.5, 0, 0]
    assert features["obfuscated"].tolist() == [0.5, 0, 0]
    assert features["capitals"].tolist() == [1.5, 0, 0]
    assert features["outbursts"].tolist() == [1, 0, 0]


def compute_reference_features(
    text: str, term_weights: dict[str, float]
) -> list[float]:
    raw_words = re.findall(r"[a-z0-9@$*]+", text.lower())
    words = [
        word.translate(str.maketrans("013457@$*", "oieastasu")) for word in raw_words
    ]
    weights = [
        1.0 if word in toxicity.INSULTS.split() else term_weights.get(word, 0)
        for word in words
    ]
    is_second_person = [
        word in toxicity.SECOND_PERSON_PRONOUNS.split() for word in words
    ]
    counts = [
        sum(weight >= threshold for weight in weights)
        for threshold in (0.6, 0.8, 0.9, 0.96)
    ]
    counts += [
        sum(is_second_person),
        sum(
            x >= 0.8 and any(is_second_person[max(0, n - 3) : n + 4])
            for n, x in enumerate(weights)
        ),
        sum(
            bool(re.search("[a-z][013457@$*]|[013457@$*][a-z]", word))
            for word in raw_words
        ),
    ]
    for chars in (string.ascii_uppercase, "!?", string.punctuation):
        counts.append(sum(map(text.count, chars)))
    top_weights = sorted([*weights, 0, 0, 0], reverse=True)[:3]
    return [
        *top_weights,
        *(count / max(1, len(words)) for count in counts),
        np.log1p(len(words)),
    ]


def test_features_match_reference_implementation():
    # The abusive text is synthetic test data.
    term_weights = {"grawlix": 0.625, "nittle": 0.875, "quimp": 0.9375}
    words = [
        *term_weights,
        "GR4WL1X!",
        "you",
        "Your",
        "m0ron?",
        "2015",
        "so,",
        "a",
        "b",
        "c",
        "d",
    ]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, size)) for size in range(40)]
    term_hashes, _ = toxicity._hash_terms(
        toxicity.Words.of([" ".join(term_weights).encode()])
    )
    lexicon = toxicity.Lexicon(term_hashes, np.float32([list(term_weights.values())]))
    features = toxicity.extract_features(
        [text.encode() for text in texts], [0] * 40, lexicon
    )
    expected = [compute_reference_features(text, term_weights) for text in texts]
    np.testing.assert_allclose(np.column_stack(list(features.values())), expected)


def test_calibration_fold_scores_match_isotonic_regression(spark):
    # The insults are synthetic and only increase the probability of a toxic label.
    rng = np.random.default_rng(0)
    texts = [f"{prose(n, 30)}{' grawlix idiot' * (n % 4)}" for n in range(400)]
    labels = [(n, int(rng.random() < n % 4 / 3.5)) for n in range(400)]
    docs = create_documents(spark, texts)
    model = toxicity.train(docs, table(spark, LABELS_SCHEMA, labels))
    calibration_df = docs.where("pmod(xxhash64(text), 5) = 0").selectExpr(
        "*", "0 AS fold"
    )
    raw_scores_df = toxicity._predict_probability(
        model.trees, toxicity._featurize(calibration_df, "doc_id", model.lexicon)
    )
    rows = model.calibration.transform(raw_scores_df).collect()

    points = [(0.0, 0), (1.0, 1), *((row.vote, labels[row.doc_id][1]) for row in rows)]
    pools = []
    for raw_score in sorted({raw_score for raw_score, _ in points}):
        pools.append([point for point in points if point[0] == raw_score])
        while (
            len(pools) > 1
            and np.mean(pools[-2], axis=0)[1] > np.mean(pools[-1], axis=0)[1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    fitted = {
        raw_score: np.mean(pool, axis=0)[1] for pool in pools for raw_score, _ in pool
    }
    assert len(set(fitted.values())) > 2
    np.testing.assert_allclose(
        [row.score for row in rows], [fitted[row.vote] for row in rows]
    )


def test_learns_insult_among_20000_stronger_terms_with_broadcast_or_join(
    spark, monkeypatch
):
    # "Grawlix" is a synthetic insult.
    def make_text(seed: int, is_toxic: bool) -> str:
        return f"{prose(seed, 40, 'ab')} {'grawlix' if is_toxic else 'a'}"

    long_toxic_text = prose(0, 15_000)
    texts = [make_text(n, n < 18) for n in range(600)] + [
        replace_random_words(long_toxic_text, n, 1) for n in range(25)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(n < 18 or n >= 600)) for n in range(len(texts))]
    )
    model = toxicity.train(create_documents(spark, texts), labels)
    unseen_docs = create_documents(
        spark,
        [
            make_text(-1000, True),
            make_text(-1000, False),
            long_toxic_text,
            long_toxic_text,
            None,
        ],
    )
    scores = collect_by_doc_id(model.score(unseen_docs), "score")
    assert model.lexicon.count() > 20_000 and scores[0] > 0.5 > scores[1]
    monkeypatch.setattr(toxicity, "_MOST_SHIPPED_TERMS", 0)
    assert collect_by_doc_id(model.score(unseen_docs), "score") == scores


def test_held_out_labels_do_not_affect_scores(spark, warehouse, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{warehouse}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{warehouse}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        queries.toxicity_scores(spark, str(path)) for path in (warehouse, tmp_path)
    )
    assert collect_by_doc_id(before, "score") == collect_by_doc_id(after, "score")
