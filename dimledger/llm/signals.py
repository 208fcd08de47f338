"""Exact per-document text statistics used as inputs to quality rules and labeling functions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dimledger.functions.columns import columns
from dimledger.llm import arrays
from dimledger.llm.documents import map_texts, text_or_empty
from dimledger.llm.words import WHITE_SPACE, Words, byte_mask

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words within a three-word window that the text holds twice or more",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before them",
    "n_upper_words": "words of two or more characters whose cased letters are all capitals",
    "n_letterless_words": "words of ASCII digits and punctuation alone",
    "n_plain_words": "words of letters alone, but for sentence punctuation around them",
    "text_hash": "a hash of the whole text",
}
SIGNALS_SCHEMA = ", ".join(f"{name} long" for name in SIGNALS)

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_PUNCTUATION = ".,;:?()\"'“”‘’«»¿"
_LETTER_BYTES = bytes(
    value for value in range(256) if value >= 128 or chr(value).isalpha()
)


def compute_text_signals(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns and SIGNALS for each row, without a shuffle. Null text is treated as empty."""
    return map_texts(
        docs.select(*columns(carry), text_or_empty()), count_signals, SIGNALS_SCHEMA
    )


def count_signals(texts: pa.Array) -> list[np.ndarray]:
    """Compute one array per signal for a chunk of texts, in SIGNALS order."""
    words = Words.of(texts)
    lines = Words.of(texts, b"\n")
    is_first, in_repeated_trigram, equals_previous = compute_repetition_flags(words)
    n_chars = pc.utf8_length(words.vocabulary).to_numpy()
    has_word = (
        _count_bytes(lines.vocabulary, WHITE_SPACE)
        < pc.binary_length(lines.vocabulary).to_numpy()
    )
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(n_chars),
        "n_symbols": words.total(_count_bytes(words.vocabulary, _SYMBOLS)),
        "n_lines": lines.total(has_word),
        "n_dup_lines": arrays.row_sums(
            has_word[lines.codes] & ~_is_first_occurrence(_factorize_per_text(lines)),
            lines.bounds,
        ),
        "n_repeat_words": arrays.row_sums(in_repeated_trigram, words.bounds),
        "n_distinct_words": arrays.row_sums(is_first, words.bounds),
        "n_echo_words": arrays.row_sums(equals_previous, words.bounds),
        "n_upper_words": words.total(
            np.asarray(pc.utf8_is_upper(words.vocabulary)) & (n_chars > 1)
        ),
        "n_letterless_words": words.total(
            _count_bytes(words.vocabulary, _LETTER_BYTES) == 0
        ),
        "n_plain_words": words.total(
            pc.utf8_is_alpha(pc.utf8_trim(words.vocabulary, _SENTENCE_PUNCTUATION))
        ),
        "text_hash": arrays.hash_strings(texts).view(np.int64),
    }
    return [counts[name] for name in SIGNALS]


def compute_repetition_flags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word masks: first occurrence in its text, part of a repeated trigram, equal to the previous word."""
    unigrams = _factorize_per_text(words)
    bigrams = arrays.factorize(unigrams[:-1] * len(unigrams) + unigrams[1:])
    trigrams = arrays.factorize(bigrams[:-1] * len(unigrams) + unigrams[2:])
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    in_repeated_trigram = np.zeros(len(unigrams), bool)
    for offset in range(3):
        in_repeated_trigram[offset : offset + len(is_repeated)] |= is_repeated
    return (
        _is_first_occurrence(unigrams),
        in_repeated_trigram,
        ~arrays.is_run_start(unigrams),
    )


def _factorize_per_text(words: Words) -> np.ndarray:
    """Assign a code to each distinct (text, word) pair, so n-grams that span two texts never count as repeats."""
    return arrays.factorize(words.rows * len(words.vocabulary) + words.codes)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return arrays.is_run_start(np.maximum.accumulate(codes))


def _count_bytes(strings: pa.Array, byte_values: bytes) -> np.ndarray:
    data, bounds = arrays.to_bytes(strings)
    return arrays.row_sums(byte_mask(data, byte_values), bounds)
