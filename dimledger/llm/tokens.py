"""Tokenize documents and split them to fit a context length."""

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from dimledger.functions.columns import columns
from dimledger.llm import arrays
from dimledger.llm.documents import iter_chunks, text_or_empty
from dimledger.llm.work import ship_package_to_executors

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize documents into one row per piece, with the `carry` columns and `piece, start, length, ids`.

    `eos_token_id` is appended to every document, so null or empty text yields one token. Only documents
    longer than `max_tokens` are split: the first piece holds the remainder and the rest are full length.
    `ids` holds little-endian uint32 values. Every row is treated as a document, including duplicates and
    rows with a null ID. `tokenizer_file` is a `tokenizers` JSON file needed only on the submitting machine.
    """
    if max_tokens < 1:
        raise ValueError(f"max_tokens must be positive, got {max_tokens}")
    ship_package_to_executors(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(*columns(carry), text_or_empty())
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([*texts.schema.fields[:-1], *piece_fields])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            doc_lengths = np.diff(bounds) + 1
            piece_bounds = arrays.lengths_to_offsets(-(-doc_lengths // max_tokens))
            rows = arrays.offsets_to_row_indices(piece_bounds)
            piece_indices = np.arange(len(rows)) - piece_bounds[rows]
            ends = (doc_lengths[rows] - 1) % max_tokens + 1 + piece_indices * max_tokens
            lengths = np.minimum(ends, max_tokens)
            packed_ids = arrays.to_binaries(
                ids, arrays.lengths_to_offsets(lengths)
            ).cast(pa.binary())
            passthrough_cols = chunk.drop_columns("text").take(rows).columns
            yield pa.record_batch(
                [
                    *passthrough_cols,
                    piece_indices.astype(np.int32),
                    ends - lengths,
                    lengths,
                    packed_ids,
                ],
                schema.names,
            )

    return texts.mapInArrow(tokenize_batches, schema)


class CachingEncoder:
    """A tokenizer wrapper that caches the token IDs of frequent words.

    Byte-level BPE never merges across the start of whitespace or a letter-to-punctuation boundary, so
    texts are split at those points and the fragments are looked up in a bounded cache. For other
    tokenizers, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = (
            _build_safe_split_table()
            if _is_plain_byte_level(json.loads(definition))
            else np.zeros(1 << 16, bool)
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of each text as a ragged array, without adding special tokens."""
        data, text_bounds = arrays.to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[text_bounds[row] : text_bounds[row + 1]] = False
        is_boundary[text_bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        fragments = (
            arrays.to_binaries(data, fragment_bounds)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded_fragments = self._look_up(
            fragments.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, byte_bounds = arrays.to_bytes(encoded_fragments.take(fragments.indices))
        return (
            ids.view(ID_TYPE),
            byte_bounds[np.searchsorted(fragment_bounds, text_bounds)]
            // ID_TYPE.itemsize,
        )

    def _look_up(self, fragments: np.ndarray) -> pa.Array:
        cached = pa.array(list(map(self._cache.get, fragments)), pa.large_binary())
        is_missing = cached.is_null()
        missing = fragments[np.asarray(is_missing)].tolist()
        encoding = self._tokenizer.encode(
            missing, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(missing) + 1))
        newly_encoded = arrays.to_binaries(np.array(encoding.ids, ID_TYPE), bounds)

        # Frequent words tend to be cached first, so evict the newest entries (LIFO) when the cache is full.
        while self._cache and len(self._cache) + len(missing) > _CACHE_ENTRIES:
            self._cache.popitem()
        entries = zip(
            missing, newly_encoded.to_numpy(zero_copy_only=False), strict=True
        )
        self._cache.update(
            islice(
                (
                    entry
                    for entry in entries
                    if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
                ),
                _CACHE_ENTRIES,
            )
        )
        return pc.replace_with_mask(cached, is_missing, newly_encoded)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the Python worker's shared encoder, so its cache is reused across tasks."""
    return CachingEncoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    return splits_words and not alters_text


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that the byte-level pre-tokenizer always splits."""
    characters = [chr(value) if value < 128 else "" for value in range(256)]
    is_letter = np.array([character.isalpha() for character in characters])
    is_punctuation = np.array(
        [
            "!" <= character <= "~" and not character.isalnum()
            for character in characters
        ]
    )
    is_space_or_newline = np.array(
        [character in (" ", "\n") for character in characters]
    )
    cannot_end_whitespace = np.ones(256, bool)
    cannot_end_whitespace[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    return (
        np.outer(cannot_end_whitespace, is_space_or_newline)
        | np.outer(is_letter, is_punctuation)
    ).ravel()
