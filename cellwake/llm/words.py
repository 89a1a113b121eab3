"""Array-backed word tokenization for a batch of texts, avoiding per-word loops in tasks."""

import string
from dataclasses import dataclass

import numpy as np

from cellwake.llm.arrays import (
    sliding_uint64,
    mix_bits,
    sizes_to_offsets,
    concat_ranges,
)

WHITE_SPACE = string.whitespace.encode()

_SPACE = ord(" ")
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as one byte buffer with offset arrays.

    Word ``i`` starts at ``joined[starts[i]]``; text ``t`` starts at word ``bounds[t]``. Each word
    is followed by a single space, so consecutive words form a contiguous slice of ``joined``.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize ``texts`` by splitting on any byte in ``separators``, dropping empty tokens."""
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(b" ".join([*texts, b""]).translate(to_spaces), np.uint8)
        in_word = data != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        joined = data[in_word | is_word_end]
        starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(
            joined.tobytes(),
            starts,
            np.searchsorted(np.flatnonzero(is_word_end), text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of n-grams of ``length`` words in each text."""
        return np.maximum(0, self.counts - length + 1)

    def leading_bytes(self, size: int) -> np.ndarray:
        """Return each word's first ``size`` bytes (at most eight), packed into a uint64."""
        sizes = np.minimum(np.diff(self.starts) - 1, size)
        return sliding_uint64(self.joined)[self.starts[:-1]] & _BYTE_MASKS[sizes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        sizes = np.diff(self.starts) - 1
        hashes = mix_bits(self.leading_bytes(8)) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        chunk_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = sliding_uint64(self.joined)[self.starts[word_indices] + offsets]
        chunks &= _BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        hashes[long_words] += np.add.reduceat(
            mix_bits(chunks ^ mix_bits(offsets)), sizes_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def spell(self, start: int, stop: int) -> bytes:
        """Return the words in the index range ``[start, stop)``, joined by spaces."""
        return self.joined[self.starts[start] : self.starts[stop] - 1]
