import random

import pytest
import xxhash

from cellwake.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    replace_random_words,
    prose,
    read_parquet_rows,
)
from tests.support import table


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components_by_brute_force(fingerprints: dict, max_distance: int) -> dict:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        for doc_id in queue:
            for other_id, bits in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprints[doc_id] ^ bits).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def test_query_matches_brute_force(spark, small_warehouse):
    rows = read_parquet_rows(small_warehouse, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    component_ids = components_by_brute_force(fingerprints, 4)
    actual = collect_by_doc_id(
        queries.simhash_groups(spark, small_warehouse), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }


def test_edge_case_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB  c d",
        "a b c d e",
        "tie " * 9 + "x",
        prose(0, 70_000),
    ]
    fingerprints_df = create_documents(spark, texts).withColumn(
        "bits", simhash.compute_simhash("text")
    )
    actual = collect_by_doc_id(fingerprints_df, "bits")
    assert [actual[i] % 2**64 for i in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance, cell_size", [(4, 2000), (4, 60), (0, 1)])
def test_components_match_brute_force_for_dense_clusters_and_chains(
    strained, distance, cell_size
):
    rng = random.Random(0)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], rng.choice([3, 4, 4, 4, 5])))
    values = (
        [flip_bits(centre, rng.randrange(8)) for _ in range(400)]
        + chain
        + [centre] * 300
    )
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    signed_rows = [
        (doc_id, (bits + 2**63) % 2**64 - 2**63)
        for doc_id, bits in fingerprints.items()
    ]
    fingerprints_df = table(strained, "doc_id long, fingerprint long", signed_rows)
    actual = collect_by_doc_id(
        simhash.group_fingerprints(fingerprints_df, distance, cell_size), "component_id"
    )
    assert actual == components_by_brute_force(fingerprints, distance)


def test_keeps_first_document_of_each_near_duplicate_group(spark):
    text = prose(0, 3000)
    docs = create_documents(
        spark, [prose(1, 50), replace_random_words(text, 0, 1), text, text, None, ""]
    )
    assert sorted(collect_by_doc_id(simhash.remove_near_duplicates(docs), "text")) == [
        0,
        1,
        4,
    ]
