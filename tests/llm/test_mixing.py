import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from cellwake.llm import mixing, queries
from tests.llm.support import collect_by_doc_id, read_parquet_rows
from tests.support import to_multiset, table

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, target double"


def test_each_source_is_within_half_a_document_of_its_target_size(strained, warehouse):
    sizes = {
        r["doc_id"]: len(r["text"].encode().split())
        for r in read_parquet_rows(warehouse, "documents")
    }
    rows = queries.source_mix(strained, warehouse).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(sizes.values()))
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert all(
            row.taken <= 3 * row.size and abs(row.copies - sampling_rate) < 1
            for row in source_rows
        )
        deviation = sum(row.taken for row in source_rows) - source_rows[0].target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(scattered):
    word_counts = {"a": 10, "Z": 1000, "é": 60, "😀": 0, "\uffff": 400, None: 30}
    sizes_df = table(
        scattered,
        SIZES_SCHEMA,
        [(doc_id, *item) for doc_id, item in enumerate(word_counts.items())],
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df)
    assert dict(weights_df.collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }
    unit_share = (1500 - 30 - 90) / 11
    expected = {
        "Z": 5 * unit_share,
        "a": 30,
        "é": unit_share,
        "\uffff": 5 * unit_share,
        "😀": 0,
        None: 90,
    }
    assert dict(
        mixing.compute_source_targets(sizes_df, weights_df).collect()
    ) == pytest.approx(expected)


def test_weighted_sample_has_fixed_size_and_does_not_depend_on_partitioning(spark):
    sizes_df = table(spark, SIZES_SCHEMA, [(doc_id, None, 1) for doc_id in range(6000)])
    targets_df = table(spark, TARGETS_SCHEMA, [(None, 6000 + 2400.0)])
    weight_col = expr("if(doc_id % 2 = 0, 3, 1)")
    copies = collect_by_doc_id(
        mixing.sample_copy_counts(sizes_df, targets_df, weight_col), "copies"
    )
    assert sum(copies.values()) == 8400 and set(copies.values()) == {1, 2}
    assert sum(
        copies[doc_id] - 1 for doc_id in range(0, 6000, 2)
    ) / 3000 == pytest.approx(0.6, abs=0.03)
    assert (
        collect_by_doc_id(
            mixing.sample_copy_counts(sizes_df.repartition(7), targets_df, weight_col),
            "copies",
        )
        == copies
    )


def test_mix_replicates_documents_and_excludes_unweighted_sources(spark):
    rows = [(1, "one two", "small"), (2, "w " * 50, "other"), (3, None, "empty")]
    docs = table(spark, "doc_id long, text string, source string", rows)
    weights_df = table(
        spark, "source string, weight double", [("small", 1.0), ("empty", 9.0)]
    )
    mixed_df = mixing.replicate_documents(docs, mixing.plan_mix(docs, weights_df))
    assert to_multiset(mixed_df) == to_multiset(
        (*rows[0], copy_no) for copy_no in (1, 2, 3)
    )
    docs_with_copy_no = docs.withColumn("copy_no", lit("earlier"))
    plan_df = table(spark, "doc_id long, copies long", [(1, 3)])
    assert to_multiset(
        mixing.replicate_documents(docs_with_copy_no, plan_df)
    ) == to_multiset(mixed_df)


def test_sample_matches_full_sort_by_pareto_rank(scattered):
    targets = {"a": 9000.0, "b": 61_234.5, None: 100.0}
    rows = [(i, [*targets][i % 3], i * i % 97) for i in range(1800)]
    sizes_df = table(scattered, SIZES_SCHEMA, rows)
    hashes = dict(sizes_df.select("doc_id", xxhash64("doc_id", lit(0))).collect())

    expected = {}
    for source, target in targets.items():
        doc_sizes = {
            doc_id: size for doc_id, doc_source, size in rows if doc_source == source
        }
        base_copies, remainder = divmod(target, sum(doc_sizes.values()))
        scale = remainder / sum(size * math.log1p(size) for size in doc_sizes.values())

        def pareto_rank(doc_id: int) -> float:
            uniform = ((hashes[doc_id] % 2**64 >> 12) + 0.5) / 2**52
            probability = scale * math.log1p(doc_sizes[doc_id])
            return uniform / (1 - uniform) / (probability / (1 - probability))

        expected |= dict.fromkeys(doc_sizes, base_copies)
        for doc_id in sorted(filter(doc_sizes.get, doc_sizes), key=pareto_rank):
            expected[doc_id] += doc_sizes[doc_id] / 2 < remainder
            remainder -= doc_sizes[doc_id]
    sampled_df = mixing.sample_copy_counts(
        sizes_df, table(scattered, TARGETS_SCHEMA, targets.items())
    )
    assert collect_by_doc_id(sampled_df, "copies") == expected


def test_breaks_rank_ties_by_doc_id(spark):
    ranked_df = spark.range(9, -1, -1).selectExpr(
        "id AS doc_id", "'a' AS stratum", "10L AS size", "0D AS log_rank", "30D AS rest"
    )
    assert collect_by_doc_id(mixing._select_by_rank(ranked_df), "drawn") == {
        doc_id: doc_id < 3 for doc_id in range(10)
    }
