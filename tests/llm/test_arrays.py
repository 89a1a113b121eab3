import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwake.llm.arrays import select_minimizers, iter_batch_slices
from cellwake.llm.blocks import pack_blocks, unpack_blocks
from cellwake.llm.multikey import Strings
from cellwake.llm.polytopes import CrossPolytopes, hadamard_transform
from cellwake.llm.words import Words

no_deadline = settings(deadline=None)
texts_strategy = st.lists(
    st.text("ab\x00é \n\x0b", max_size=40).map(str.encode), min_size=1
)


@no_deadline
@given(texts_strategy)
def test_words_match_whitespace_split_and_hash_without_collisions(batch):
    words = Words.of(batch)
    expected = [word for text in batch for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in batch]
    assert [words.spell(i, i + 1) for i in range(len(expected))] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_minimizer_is_leftmost_minimum_hash_in_each_window(values, width):
    window_starts = np.arange(max(0, len(values) - width + 1))
    runs = zip(
        *select_minimizers(np.array(values, np.uint64) << 32, width, window_starts)
    )
    positions = [
        position for position, first, last in runs for _ in range(first, last + 1)
    ]
    assert positions == [
        start + np.argmin(values[start : start + width]) for start in window_starts
    ]


def test_batch_slices_respect_size_limit_and_keep_oversized_items():
    assert list(iter_batch_slices([2, 3, 9, 1, 0, 4], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 4))))
def test_pack_and_unpack_blocks_round_trip(rows):
    records = np.array(rows, [("value", "<i8"), ("bucket", "<i4")])
    bucket_ids, blocks = pack_blocks(records, records["bucket"])
    assert bucket_ids.tolist() == sorted({bucket for _, bucket in rows})
    unpacked = unpack_blocks(pa.chunked_array([blocks]), records.dtype)
    assert unpacked.tolist() == sorted(rows, key=lambda row: row[1])


@no_deadline
@given(texts_strategy, st.integers(0, 20))
def test_multikey_quicksort_matches_builtin_sort(suffixes, prefix_length):
    values = [b"p" * prefix_length + suffix for suffix in suffixes]
    assert [values[i] for i in Strings.of(values).sorted_order()] == sorted(values)


def test_common_prefix_excludes_padding():
    strings = Strings.of([b"ab", b"ab\x00\x00", b"abcdefgh", b"abcdefgh"])
    assert strings.common_prefixes(
        np.array([0, 1, 2]), np.array([1, 2, 3])
    ).tolist() == [2, 2, 8]


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    lsh = CrossPolytopes.draw(dimensions=5, buckets=100, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 5))
    probes = lsh.probe(vectors, lsh.buckets)
    assert lsh.axes == (8, 3)
    assert (probes[:, :, :1] == lsh.probe(7 * vectors, 1)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(2 * lsh.buckets)).all()
