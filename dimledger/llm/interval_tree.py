"""Longest common prefix (LCP) interval tree over a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

An interval is a run of suffixes with a common prefix that adjacent suffixes do not share. That prefix
is right-maximal; if the bytes preceding the suffixes also differ, it is a maximal repeat.

Each task scans slices of the array with a stack. Intervals at a slice boundary may continue into the
next slice, so each is emitted as one partial summary, and a second pass merges the summaries. This
limits skew: no task sees more than a slice of a passage's suffixes, however often the passage occurs.
"""

from collections.abc import Generator, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimledger.llm.work import Workspace, ship_package_to_executors, task_count

# Sentinel for a preceding byte that is missing or differs between occurrences.
DIVERSE = -1

# Output row kinds: a maximal repeat, its occurrences after the first document, or a partial summary.
REPEAT = "repeat"
RECURRENCE = "recurrence"
UNFINISHED = "unfinished"

_SLICE_ROWS = 1 << 17
_BATCH_ROWS = 1 << 12
_SCHEMA = (
    "kind string, length int, text binary, left int, resumes boolean, doc_id long, starts array<int>, "
    "last_doc_id long, n_occurrences long, first_rank long, last_rank long"
)


class Interval(NamedTuple):
    """Suffixes with the prefix `text`. `doc_id` is their first document and `starts` are their offsets in it."""

    text: bytes
    left: int
    resumes: bool
    doc_id: int
    starts: list[int]
    last_doc_id: int
    n_occurrences: int
    first_rank: int
    last_rank: int


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Sort materialized suffixes by text and add an increasing `rank` that is consecutive within each partition."""
    n_tasks = task_count(suffixes.sparkSession, suffixes.count(), _SLICE_ROWS)
    sorted_suffixes = suffixes.repartitionByRange(
        n_tasks, "text", "doc_id"
    ).sortWithinPartitions("text", "doc_id")
    return sorted_suffixes.withColumn("rank", F.monotonically_increasing_id())


def scan_intervals(
    suffix_array: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Scan a materialized suffix array and return its REPEAT and RECURRENCE rows, distinguished by `kind`."""
    ship_package_to_executors(suffix_array.sparkSession)
    scan = partial(
        _scan_batches,
        min_length=min_length,
        schema=to_arrow_schema(StructType.fromDDL(_SCHEMA)),
    )
    rank = F.col("rank")
    leaves = suffix_array.withColumns(
        {
            "last_doc_id": F.col("doc_id"),
            "n_occurrences": F.size("starts"),
            "first_rank": rank,
            "last_rank": rank,
        }
    )
    first_pass = workspace.save(
        leaves.select(*Interval._fields).mapInArrow(
            partial(scan, in_slices=True), _SCHEMA
        )
    )
    summaries = first_pass.where(F.col("kind") == UNFINISHED).select(*Interval._fields)
    sorted_summaries = summaries.repartition(
        F.substring("text", 1, min_length)
    ).sortWithinPartitions("text")
    second_pass = workspace.save(
        sorted_summaries.mapInArrow(partial(scan, in_slices=False), _SCHEMA)
    )
    return first_pass.where(F.col("kind") != UNFINISHED).unionByName(second_pass)


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    min_length: int,
    schema: pa.Schema,
    in_slices: bool,
) -> Iterator[pa.RecordBatch]:
    leaves = chain.from_iterable(
        map(Interval, *map(_to_pylist, batch.columns)) for batch in batches
    )
    runs = _iter_slices(leaves) if in_slices else [leaves]
    results = chain.from_iterable(_scan(run, min_length, in_slices) for run in runs)
    while rows := list(islice(results, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list without the per-value Arrow scalars that make `to_pylist` several times slower."""
    if pa.types.is_list(column.type):
        values = _to_pylist(column.values)
        return [
            values[start:end] for start, end in pairwise(_to_pylist(column.offsets))
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_slices(leaves: Iterable[Interval]) -> Iterator[Iterator[Interval]]:
    """Yield size-limited runs of consecutive ranks, regardless of file read order."""
    for _, run in groupby(
        enumerate(leaves),
        lambda item: (item[1].first_rank - item[0], item[0] // _SLICE_ROWS),
    ):
        yield (leaf for _, leaf in run)


def _scan(
    leaves: Iterable[Interval], min_length: int, is_slice: bool
) -> Iterator[tuple]:
    """Traverse the interval tree bottom-up. None marks a child already emitted as a partial summary."""
    stack: list[tuple[int, list[Interval | None]]] = []
    for index, (child, next_leaf) in enumerate(pairwise(chain(leaves, [None]))):
        lcp_length = (
            _common_prefix_length(child.text, next_leaf.text) if next_leaf else 0
        )
        if is_slice and (index == 0 or next_leaf is None):
            yield UNFINISHED, len(child.text), *child
            child = None
        while stack and stack[-1][0] > lcp_length:
            length, children = stack.pop()
            child = yield from _close(length, [*children, child])
        if stack and stack[-1][0] == lcp_length:
            stack[-1][1].append(child)
        elif lcp_length >= min_length:
            stack.append((lcp_length, [child]))


def _close(
    length: int, children: list[Interval | None]
) -> Generator[tuple, None, Interval | None]:
    """Merge children with a `length`-byte common prefix, yield output rows, and return the interval if complete."""
    complete = [child for child in children if child]
    if not complete:
        return None
    (
        texts,
        left_bytes,
        resumes,
        doc_ids,
        _,
        last_doc_ids,
        counts,
        first_ranks,
        last_ranks,
    ) = zip(*complete, strict=True)
    first_doc_id = min(doc_ids)
    interval = Interval(
        text=texts[0][:length],
        left=left_bytes[0] if len(set(left_bytes)) == 1 else DIVERSE,
        resumes=any(resumes),
        doc_id=first_doc_id,
        starts=[
            start
            for child in complete
            if child.doc_id == first_doc_id
            for start in child.starts
        ],
        last_doc_id=max(last_doc_ids),
        n_occurrences=sum(counts),
        first_rank=min(first_ranks),
        last_rank=max(last_ranks),
    )
    is_unfinished = len(complete) < len(children)
    is_maximal = interval.left == DIVERSE
    if is_maximal or interval.resumes or is_unfinished:
        yield from (
            (RECURRENCE, length, None, *child[1:])
            for child in complete
            if child.doc_id != first_doc_id
        )
    if is_unfinished:
        yield UNFINISHED, length, *interval
        return None
    if is_maximal and interval.last_doc_id != first_doc_id:
        yield REPEAT, length, *interval._replace(starts=[])
    return interval


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8
