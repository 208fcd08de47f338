"""Prefilter corpus suffixes to those that can start a repeat shared between documents.

A full suffix array is many times the size of the corpus, so two hash-based passes prune it. The first
keeps the spans that may occur in another document; the second keeps the positions in those spans that
are left-diverse (not always preceded by the same byte). Hash collisions only add false positives, and
candidates are later compared byte by byte, so neither pass affects the result.

Documents are hash-partitioned into blocks. To limit skew, each block deduplicates its keys and packs
them into one row per key range (slot). Even a passage shared by a third of all documents therefore
sends only one key per block to the task that aggregates it.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimledger.llm import arrays
from dimledger.llm.documents import iter_chunks
from dimledger.llm.interval_tree import DIVERSE
from dimledger.llm.work import ship_package_to_executors, task_count

_KEYS_PER_TASK = 1 << 19
_CHUNK_BYTES = 1 << 16


class _Windows(NamedTuple):
    """Runs of adjacent windows sharing a key in a chunk: start offset, window count, key and preceding byte."""

    first: np.ndarray
    size: np.ndarray
    key: np.ndarray
    left: np.ndarray


def find_shared_spans(texts: DataFrame, n_bytes: int, width: int) -> DataFrame:
    """Return disjoint spans (`doc_id, start, text`) covering every `width`-byte substring shared between texts."""
    key_fn = partial(_key_by_minimizer, width=width)
    extract_fn = partial(_extract_spans, width=width)
    return _extract_candidates(
        texts,
        4 * n_bytes / width,
        key_fn,
        extract_fn,
        "doc_id long, start int, text binary",
    )


def find_branching_suffixes(spans: DataFrame, width: int, horizon: int) -> DataFrame:
    """Return the first `horizon` bytes of each suffix that can start a maximal repeat or continue a longer one.

    Identical suffixes within a span are grouped into one row listing their `starts`. `left` is the preceding byte.
    """
    n_bytes = spans.agg(F.sum(F.length("text"))).first()[0] or 0
    key_fn = partial(_key_by_content, width=width)
    extract_fn = partial(_extract_suffixes, width=width, horizon=horizon)
    schema = "text binary, left int, resumes boolean, doc_id long, starts array<int>"
    return _extract_candidates(spans, n_bytes, key_fn, extract_fn, schema)


def _extract_candidates(
    df: DataFrame, n_keys: float, key_fn: Callable, extract_fn: Callable, schema: str
) -> DataFrame:
    """Find windows whose key is left-diverse and occurs in multiple documents, and extract them with `extract_fn`."""
    ship_package_to_executors(df.sparkSession)
    n_tasks = task_count(df.sparkSession, n_keys, _KEYS_PER_TASK)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pack_keys(windows: _Windows) -> np.ndarray:
        return arrays.hash_to_bucket(windows.key, n_tasks) << 32 | windows.key.astype(
            np.uint32
        )

    def summarize_block(block: pa.Table) -> pa.Table:
        occurrences = []
        for chunk in iter_chunks(block.to_batches(), _CHUNK_BYTES):
            data, bounds = arrays.to_bytes(chunk["text"])
            windows = key_fn(data, bounds)
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(),
                np.diff(np.searchsorted(windows.first, bounds)),
            )
            occurrences.append((pack_keys(windows), windows.left, doc_ids))
        return _summarize_block_keys(
            block["block"][0].as_py(),
            *map(np.concatenate, zip(*occurrences, strict=True)),
        )

    def extract_from_block(block: pa.Table, candidates: pa.Table) -> pa.Table:
        candidate_keys = np.sort(
            np.append(
                arrays.to_bytes(candidates["keys"])[0].view(np.int64),
                np.iinfo(np.int64).max,
            )
        )
        batches = []
        for chunk in iter_chunks(block.to_batches(), _CHUNK_BYTES):
            windows = key_fn(*arrays.to_bytes(chunk["text"]))
            keys = pack_keys(windows)
            if records := extract_fn(
                chunk,
                windows,
                candidate_keys[np.searchsorted(candidate_keys, keys)] == keys,
            ):
                batches.append(
                    pa.record_batch(
                        list(zip(*records, strict=True)), schema=arrow_schema
                    )
                )
        return pa.Table.from_batches(batches, arrow_schema)

    blocks = df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_tasks))
    ).groupBy("block")
    summaries = blocks.applyInArrow(
        summarize_block,
        "block long, slot long, keys binary, lefts binary, shared binary",
    )
    candidates = summaries.groupBy("slot").applyInArrow(
        _find_candidate_keys, "block long, keys binary"
    )
    return blocks.cogroup(candidates.groupBy("block")).applyInArrow(
        extract_from_block, schema
    )


class _KeyGroups:
    """Items grouped by key, in ascending key order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        is_group_start = arrays.is_run_start(keys[self.order])
        self.heads = self.order[is_group_start]
        self.groups = np.cumsum(is_group_start) - 1
        self._followers = np.flatnonzero(~is_group_start)

    def varies(self, values: np.ndarray) -> np.ndarray:
        """Return whether each group has more than one distinct value in `values`."""
        differs = (
            values[self.order[self._followers]]
            != values[self.order[self._followers - 1]]
        )
        result = np.zeros(len(self.heads), bool)
        result[self.groups[self._followers[differs]]] = True
        return result


def _summarize_block_keys(
    block_id: int, keys: np.ndarray, left_bytes: np.ndarray, doc_ids: np.ndarray
) -> pa.Table:
    """Return one row per slot with the block's distinct keys, their preceding bytes and multi-document flags."""
    key_groups = _KeyGroups(keys)
    distinct_keys = keys[key_groups.heads]
    slot_starts = arrays.find_run_starts(distinct_keys >> 32)
    bounds = np.append(slot_starts, len(distinct_keys))
    return pa.table(
        {
            "block": np.full(len(slot_starts), block_id),
            "slot": distinct_keys[slot_starts] >> 32,
            "keys": _to_binary_array(distinct_keys.astype(np.uint32), bounds),
            "lefts": _to_binary_array(
                np.where(
                    key_groups.varies(left_bytes), DIVERSE, left_bytes[key_groups.heads]
                ).astype(np.int16),
                bounds,
            ),
            "shared": _to_binary_array(key_groups.varies(doc_ids), bounds),
        }
    )


def _find_candidate_keys(reports: pa.Table) -> pa.Table:
    """Merge one slot's summaries and return each block's keys that are left-diverse and occur in multiple documents."""
    shared, bounds = arrays.to_bytes(reports["shared"])
    keys = arrays.to_bytes(reports["keys"])[0].view(np.uint32)
    left_bytes = arrays.to_bytes(reports["lefts"])[0].view(np.int16)
    key_groups = _KeyGroups(keys)
    in_multiple_docs = key_groups.varies(
        arrays.offsets_to_row_indices(bounds)
    ) | shared[key_groups.heads].view(bool)
    is_left_diverse = key_groups.varies(left_bytes) | (
        left_bytes[key_groups.heads] == DIVERSE
    )
    is_candidate = np.empty(len(keys), bool)
    is_candidate[key_groups.order] = (in_multiple_docs & is_left_diverse)[
        key_groups.groups
    ]
    counts = arrays.row_sums(is_candidate, bounds)
    candidate_keys = _to_binary_array(
        reports["slot"][0].as_py() << 32 | keys[is_candidate].astype(np.int64),
        arrays.lengths_to_offsets(counts),
    )
    return pa.table({"block": reports["block"], "keys": candidate_keys}).filter(
        counts > 0
    )


def _key_by_minimizer(data: np.ndarray, bounds: np.ndarray, width: int) -> _Windows:
    """Key each window by the minimum hash of its half-width substrings, which adjacent windows often share."""
    ngram_size = width // 2
    min_hashes = _sliding_reduce(
        np.minimum,
        _rolling_hashes(data, ngram_size) | np.uint64(1),
        width - ngram_size + 1,
    )
    min_hashes *= arrays.window_fits_in_row(bounds, width)
    run_starts = arrays.find_run_starts(min_hashes)
    run_lengths = np.diff(run_starts, append=len(min_hashes))
    is_valid = min_hashes[run_starts] > 0
    return _Windows(
        run_starts[is_valid],
        run_lengths[is_valid],
        arrays.mix64(min_hashes[run_starts[is_valid]]),
        np.full(is_valid.sum(), DIVERSE, np.int16),
    )


def _key_by_content(data: np.ndarray, bounds: np.ndarray, width: int) -> _Windows:
    """Key each window by a hash of all its bytes. Span starts are left-diverse, as no repeat extends past them."""
    left_bytes = np.roll(data, 1).astype(np.int16)
    left_bytes[bounds[:-1]] = DIVERSE
    starts = np.flatnonzero(arrays.window_fits_in_row(bounds, width))
    return _Windows(
        starts,
        np.ones_like(starts),
        arrays.mix64(_rolling_hashes(data, width)[starts]),
        left_bytes[starts],
    )


def _extract_spans(
    chunk: pa.RecordBatch, windows: _Windows, contested: np.ndarray, width: int
) -> list[tuple]:
    if not contested.any():
        return []
    data, bounds = arrays.to_bytes(chunk["text"])
    starts = windows.first[contested]
    ends = starts + windows.size[contested] + width - 1
    is_disjoint = starts[1:] >= ends[:-1]
    starts, ends = (
        starts[np.append(True, is_disjoint)],
        ends[np.append(is_disjoint, True)],
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    texts = [data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)]
    return list(
        zip(
            chunk["doc_id"].to_numpy()[rows].tolist(),
            (starts - bounds[rows]).tolist(),
            texts,
            strict=True,
        )
    )


def _extract_suffixes(
    chunk: pa.RecordBatch,
    windows: _Windows,
    contested: np.ndarray,
    width: int,
    horizon: int,
) -> list[tuple]:
    data, bounds = arrays.to_bytes(chunk["text"])
    is_resume_point = _is_minimizer(windows, len(data), horizon - width)
    is_selected = contested | is_resume_point
    offsets = windows.first[is_selected]
    rows = np.searchsorted(bounds, offsets, "right") - 1
    fields = (
        offsets,
        np.minimum(offsets + horizon, bounds[rows + 1]),
        windows.left[is_selected],
        is_resume_point[is_selected],
        chunk["doc_id"].to_numpy()[rows],
        chunk["start"].to_numpy()[rows] + offsets - bounds[rows],
    )
    text, suffixes = data.tobytes(), defaultdict(list)
    for offset, end, left_byte, resumes, doc_id, start in zip(
        *(field.tolist() for field in fields), strict=True
    ):
        suffixes[text[offset:end], left_byte, resumes, doc_id].append(start)
    return [(*suffix, starts) for suffix, starts in suffixes.items()]


def _is_minimizer(windows: _Windows, n_bytes: int, n_adjacent: int) -> np.ndarray:
    """Flag windows with the minimum key in some run of `n_adjacent` windows, consistently across copies of a text."""
    padded_keys = np.zeros(n_adjacent - 1 + n_bytes, np.uint32)
    window_keys = windows.key.astype(np.uint32) | 1
    padded_keys[n_adjacent - 1 + windows.first] = window_keys
    return (
        _sliding_reduce(
            np.maximum, _sliding_reduce(np.minimum, padded_keys, n_adjacent), n_adjacent
        )[windows.first]
        == window_keys
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes starting at each offset. The result is undefined where fewer bytes remain."""
    segment_hashes = arrays.mix64(
        arrays.read_uint64_windows(data) << np.uint64(8 * max(8 - width, 0))
    )
    hashes = segment_hashes.copy()
    for offset in range(8, width, 8):
        step = min(offset, width - 8)
        hashes *= arrays.GOLDEN_GAMMA
        hashes[:-step] += segment_hashes[step:]
    return hashes


def _sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of the `width` values starting at each index, truncating windows at the end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.concatenate(
            [reduce_fn(values[:-step], values[step:]), values[-step:]]
        )
        current_width += step
    return values


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return arrays.to_binaries(values, bounds).cast(pa.binary())
