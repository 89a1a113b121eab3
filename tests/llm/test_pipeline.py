from functools import partial

import corpus_pipeline
from cellwake.llm.corpus import TABLES
from cellwake.workspace import materialize
from tests.llm import support
from tests.llm.support import collect_by_doc_id, replace_random_words
from tests.support import table

# Limit the alphabet so the text has only a few thousand distinct trigrams, like natural language.
prose = partial(support.prose, letters="aeiouklmnsté")


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    question = prose(100, 30)
    passage = prose(101, 80)
    long_text = prose(102, 3000)
    clean_texts = {doc_id: prose(doc_id, 5 + 20 * doc_id) for doc_id in range(8)} | {
        8: long_text
    }
    dirty_texts = {10: None, 11: "12 34", 12: prose(12, 30, letters="абвгдежз")}
    dirty_texts |= {
        20: long_text,
        21: replace_random_words(long_text, 0, 1),
        40: f"so {question}",
    }
    dirty_texts |= {30: f"{prose(30, 99)}<{passage}", 31: f"{prose(31, 99)}>{passage}"}
    short_words = " ".join(word[:3] for word in prose(103, 51).split())
    dirty_texts |= {doc_id: f"{prose(doc_id, 99)} {short_words}" for doc_id in (32, 33)}
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id % 3 else None,
            f"source{doc_id % 2}",
            len(text or ""),
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs = table(spark, TABLES["documents"], rows)
    benchmark_df = table(spark, TABLES["benchmark"], [(1, question)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    remaining_ids = set(clean_texts) | set(dirty_texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, 21}, set(), {40}]
    ):
        result_df = materialize(stage(spark, docs, str(tmp_path)))
        texts, remaining_ids = (
            collect_by_doc_id(result_df, "text"),
            remaining_ids - removed_ids,
        )
        assert result_df.dtypes == docs.dtypes and set(texts) == remaining_ids
        assert all(texts[doc_id] == text for doc_id, text in clean_texts.items())
        docs = result_df
    assert (
        texts[30] == dirty_texts[30]
        and texts[31] == f"{prose(31, 99)}>{passage.split()[0]}"
    )
    assert texts[32] == dirty_texts[32] and texts[33] == prose(33, 99)
    assert docs.where("n_chars != length(text) OR lang IS DISTINCT FROM 'aa'").isEmpty()

    mixed_df = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    assert all(
        row.text == texts[row.doc_id] and row.copy_no <= 3 for row in mixed_df.collect()
    )
    assert not mixed_df.where("source = 'source1' AND copy_no = 2").isEmpty()
