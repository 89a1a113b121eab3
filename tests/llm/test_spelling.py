import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwake.llm import automata, spelling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

VOCABULARIES = st.sets(st.text("aé😀", max_size=5), max_size=40).map(sorted)


def is_one_edit_apart(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def tokenize(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def variants_by_brute_force(
    words, min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        w: count
        for w, count in Counter(words).items()
        if len(w) >= min_length and count >= min_count
    }
    neighbours, parents = defaultdict(list), {}
    for word in counts:
        neighbours[word] = [other for other in counts if is_one_edit_apart(word, other)]
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        parents[word] = (
            most_frequent
            if most_frequent is not None and counts[most_frequent] >= 5 * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            w,
            parents[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents[w]),
        )
        for w in counts
    ]


@settings(deadline=None)
@given(VOCABULARIES)
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    suffix_sets = {
        frozenset(
            other[prefix_length:]
            for other in words
            if other.startswith(word[:prefix_length])
        )
        for word in words
        for prefix_length in range(len(word) + 1)
    }
    acceptor = automata.build_minimal_acceptor(words)
    assert len(acceptor.arcs) == max(1, len(suffix_sets)) + 1
    for index, word in enumerate(words):
        state, rank = acceptor.initial, 0
        for letter in [*word, automata.END]:
            state, offset = acceptor.arcs[state][letter]
            rank += offset
        assert (state, rank) == (automata.FINAL_STATE, index)


@settings(deadline=None)
@given(VOCABULARIES)
def test_composition_has_exactly_one_path_per_pair_at_edit_distance_one(words):
    acceptor = automata.build_minimal_acceptor(words)
    index_pairs = automata.iter_accepted_pairs(
        automata.compose(acceptor, automata.one_edit, acceptor)
    )
    assert to_multiset(
        sorted((words[i], words[j])) for i, j in index_pairs
    ) == to_multiset(
        (word, other)
        for word in words
        for other in words
        if word < other and is_one_edit_apart(word, other)
    )


def test_finds_all_pairs_with_small_partitions_and_long_shared_affixes(strained):
    rng = random.Random(0)
    stems = {"".join(rng.choices("ab😀é", k=rng.randint(0, 5))) for _ in range(300)}
    words = sorted(stems) + [f"{'x' * 50}{stem}{'y' * 50}" for stem in sorted(stems)]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 1, 1, 2, 5, 25]))
    ]
    words_df = table(strained, "word string", [(None,), *zip(occurrences)])
    result_df = spelling.group_spelling_variants(
        words_df, shortest=0, least=1, partition_size=40
    )
    assert to_multiset(result_df) == to_multiset(
        variants_by_brute_force(occurrences, 0, 1)
    )

    vocabulary_df = table(
        strained, "word string, n long", [(word, 1) for word in words]
    )
    partition_sizes_df = (
        spelling.partition_by_affixes(vocabulary_df, 40).groupBy("head", "tail").count()
    )
    assert max(size for *_, size in partition_sizes_df.collect()) <= 40


def test_resolves_canonical_forms_with_ties_chains_and_very_long_words(spark):
    long_word = "z" * 200_000
    counts = {
        "colour": 5,
        "Colours": 25,
        "colourz": 25,
        "coloursé": 125,
        "COLOURSÉs": 9,
    }
    counts |= {"color": 999, "kolour": 4, long_word: 25, long_word + "z": 5}
    texts = [f"{word}, " * count for word, count in counts.items()]
    docs = with_conflicting_columns(create_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    assert to_multiset(
        spelling.group_spelling_variants(spelling.extract_words(docs))
    ) == to_multiset(
        [
            ("colour", "colours", "coloursé", 5, 2, 25),
            ("colours", "coloursé", "coloursé", 25, 3, 125),
            ("colourz", None, "colourz", 25, 2, None),
            ("coloursé", None, "coloursé", 125, 1, None),
            ("coloursÉs", None, "coloursÉs", 9, 0, None),
            (long_word, None, long_word, 25, 1, None),
            (long_word + "z", long_word, long_word, 5, 1, 25),
        ]
    )


def test_extracts_words_from_every_row_including_duplicates_with_null_ids(spark):
    text = "ÀB×c dĀe_KK1"
    docs = table(
        spark, "doc_id long, text string, word int", [(None, text, 1)] * 2 + [{}]
    )
    assert to_multiset(spelling.extract_words(docs)) == to_multiset(
        (None, token) for token in 2 * tokenize(text)
    )


def test_empty_table_has_no_words(spark):
    assert (
        spelling.group_spelling_variants(
            spelling.extract_words(create_documents(spark, []))
        ).collect()
        == []
    )


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_spelling_variants(table(spark, "word string", []), dominance=1)
