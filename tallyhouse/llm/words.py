"""Dictionary-encode a batch's words as flat arrays, so each distinct word is processed once."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """A flat array with offsets, where text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer or boolean ``weights``, aligned with ``values``, for each text."""
        return np.diff(sizes_to_offsets(weights)[self.bounds])

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]


class WordBatch:
    """Texts split on ASCII whitespace, with words encoded as ``ids`` into a ``vocabulary``."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.values.dictionary_encode()
        non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
        self.vocabulary = encoded.dictionary
        self.ids = RaggedArray(
            encoded.indices.to_numpy()[non_empty],
            sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    def spellings(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def total(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the weights of each text's words, given one weight per vocabulary entry."""
        return self.ids.total(
            vocab_weights.to_numpy(zero_copy_only=False)[self.ids.values]
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash for every word, stable across batches."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64
        )
        return RaggedArray(vocab_hashes[self.ids.values], self.ids.bounds)

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram that repeats within that text."""
        text_indices = self.ids.owners()
        word_ids = self.ids.values
        salted_hashes = mix64(
            (text_indices << 32 | word_ids).astype(np.uint64) + GOLDEN_GAMMA
        )
        ngrams = shingle_hashes(RaggedArray(salted_hashes, self.ids.bounds), ngram_size)
        _, inverse, counts = np.unique(
            ngrams.values, return_inverse=True, return_counts=True
        )
        duplicates = np.flatnonzero(counts[inverse] > 1)
        starts = (
            duplicates + (self.ids.bounds - ngrams.bounds)[ngrams.owners()[duplicates]]
        )
        covered = np.zeros(len(word_ids), bool)
        for offset in range(ngram_size):
            covered[starts + offset] = True
        return self.ids.total(covered)


def shingle_hashes(hashes: RaggedArray, size: int) -> RaggedArray:
    """Hash every ``size``-word shingle. Shorter texts yield one shingle, and empty texts none."""
    word_counts = hashes.sizes()
    padding = (size - 1) * np.arange(len(hashes.bounds))
    padded = np.zeros(len(hashes.values) + padding[-1] + size, np.uint64)
    padded[np.arange(len(hashes.values)) + np.repeat(padding[:-1], word_counts)] = (
        hashes.values
    )
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[offset : offset + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    bounds = sizes_to_offsets(shingle_counts)
    starts = np.arange(bounds[-1]) + np.repeat(
        (hashes.bounds + padding - bounds)[:-1], shingle_counts
    )
    return RaggedArray(mix64(rolling_hashes[starts]), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
