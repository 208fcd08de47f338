"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from dimledger.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenise texts by splitting on runs of the given ASCII separators."""
        data, text_offsets = arrays.to_bytes(texts)
        in_word = ~byte_mask(data, separators)
        is_word_start = arrays.is_run_start(in_word)
        is_word_start[text_offsets[text_offsets < len(data)]] = True
        is_word_start &= in_word
        word_bytes = data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        encoded = (
            arrays.to_binaries(word_bytes, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        row_offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return Words(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), row_offsets
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return arrays.offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return arrays.hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `vocab_values`, which has one value per vocabulary entry, over the words of each text."""
        return arrays.row_sums(np.asarray(vocab_values)[self.codes], self.bounds)

    def phrase_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))
        ngram_hashes = self.hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= arrays.GOLDEN_GAMMA
            ngram_hashes[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return arrays.mix64(ngram_hashes)


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
    lookup_table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
