"""Find substrings shared between documents as maximal repeats in a distributed suffix array.

Texts are treated as UTF-8 bytes, and repeats never cross document boundaries. Exact duplicates are separated
first, `suffix_sieve` selects the candidate suffixes to sort, and `interval_tree` finds the repeats among them.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm import arrays
from dimledger.llm.documents import iter_chunks, deduplicate_by_id, text_or_empty
from dimledger.llm.interval_tree import (
    RECURRENCE,
    REPEAT,
    scan_intervals,
    sort_suffixes,
)
from dimledger.llm.suffix_sieve import find_branching_suffixes, find_shared_spans
from dimledger.llm.work import Workspace, broadcast_if_small

_HORIZON_GROWTH_FACTOR = 4
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class RepeatIndex:
    """The suffix array and interval tree of a corpus, persisted in the shared folder.

    `copies` holds `doc_id, original_id, length` for each document that is an exact duplicate of an earlier
    one. The suffix array covers the remaining documents.
    """

    texts: DataFrame
    copies: DataFrame
    suffix_array: DataFrame
    intervals: DataFrame
    horizon: int

    @staticmethod
    def build(
        docs_df: DataFrame, min_length: int = 50, horizon: int = 256
    ) -> "RepeatIndex":
        """Index the repeats of at least `min_length` bytes that occur in two or more documents.

        Suffixes are sorted by their first `horizon` bytes, which keeps the cost linear for long and periodic
        texts. This does not affect results: a longer repeat resumes at content-defined positions.

        Null text is treated as empty. Rows are deduplicated by id, rows with a null id are dropped, other
        columns are ignored, and empty input gives empty results.
        """
        if not 2 <= min_length < horizon:
            raise ValueError(
                f"need 2 <= min_length < horizon, got {min_length} and {horizon}"
            )
        texts_df = deduplicate_by_id(docs_df).select(
            F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        index_workspace = Workspace(docs_df.sparkSession, "repeat-index")
        with Workspace(docs_df.sparkSession, "suffix-sieve") as workspace:
            eligible_df = texts_df.filter(F.length("text") >= min_length)
            digest = F.unhex(F.sha2("text", 256)).alias("digest")
            digests_df = workspace.save(
                eligible_df.select("doc_id", F.length("text").alias("length"), digest)
            )
            originals_df = digests_df.groupBy("digest").agg(
                F.min("doc_id").alias("original_id"), F.count("*").alias("n")
            )
            duplicates_df = digests_df.join(
                workspace.save(originals_df.filter("n > 1")), "digest"
            ).filter("doc_id != original_id")
            duplicates_df = index_workspace.save(
                duplicates_df.select("doc_id", "original_id", "length")
            )

            distinct_df = eligible_df.join(
                broadcast_if_small(duplicates_df), "doc_id", "left_anti"
            )
            n_bytes = digests_df.agg(F.sum("length")).first()[0] or 0
            shared_spans_df = workspace.save(
                find_shared_spans(distinct_df, n_bytes, min_length)
            )
            suffix_array_df = index_workspace.save(
                sort_suffixes(
                    workspace.save(
                        find_branching_suffixes(shared_spans_df, min_length, horizon)
                    )
                )
            )
        return RepeatIndex(
            texts_df,
            duplicates_df,
            suffix_array_df,
            scan_intervals(suffix_array_df, min_length, index_workspace),
            horizon,
        )

    def deduplicated(self) -> DataFrame:
        """Remove repeats that also occur under a smaller doc_id, returning `doc_id, n_bytes, spans, kept`.

        `spans` are the merged removed ranges as `(start, end)` byte offsets. `kept` is binary because a span
        can split a multibyte character. Repeats are detected in the original text, not in the remaining text.
        """
        recurrences_df = self.intervals.filter(F.col("kind") == RECURRENCE).select(
            "doc_id", "starts", "length"
        )
        duplicates_df = self.copies.select(
            "doc_id", F.array(F.lit(0)).alias("starts"), "length"
        )
        removals_df = (
            recurrences_df.union(duplicates_df)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("starts", "length")).alias("cuts"))
        )
        schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
        return self.texts.join(removals_df, "doc_id", "left").mapInArrow(
            lambda batches: map(_remove_spans, iter_chunks(batches)), schema
        )

    def maximal_repeats(self) -> DataFrame:
        """Return every occurrence of every maximal repeat as `repeat_id, length, n_occurrences, doc_id, start`.

        `repeat_id` is the SHA-256 of the substring. Exact duplicate documents are listed only in `copies`.
        Repeats that reach the horizon are re-sorted on longer prefixes until their full lengths are known.
        Repeats nest, so the output can be much larger than the corpus: a run of n identical bytes in two
        documents has about n maximal repeats with up to n occurrences each.
        """
        index_workspace = Workspace(self.texts.sparkSession, "maximal-repeats")
        suffix_array_df = self.suffix_array
        intervals_df = self.intervals
        depth = self.horizon
        level_dfs = []
        while True:
            repeats_df = intervals_df.filter(F.col("kind") == REPEAT)
            level_dfs.append(
                _expand_occurrences(
                    repeats_df.filter(F.col("length") < depth), suffix_array_df
                ).drop("left")
            )
            truncated_df = repeats_df.filter(F.col("length") == depth)
            if truncated_df.isEmpty():
                return reduce(DataFrame.union, level_dfs)
            occurrences_df = _expand_occurrences(truncated_df, suffix_array_df).join(
                self.texts, "doc_id"
            )
            prefix = F.substring(
                "text", F.col("start") + 1, F.lit(depth * _HORIZON_GROWTH_FACTOR)
            ).alias("text")
            extended_df = occurrences_df.select(
                prefix,
                "left",
                F.expr("false AS resumes"),
                "doc_id",
                F.expr("array(start) AS starts"),
            )
            with Workspace(self.texts.sparkSession, "deeper-suffixes") as workspace:
                suffix_array_df = index_workspace.save(
                    sort_suffixes(workspace.save(extended_df))
                )
            intervals_df = scan_intervals(suffix_array_df, depth, index_workspace)
            depth = depth * _HORIZON_GROWTH_FACTOR


def _expand_occurrences(repeats_df: DataFrame, suffix_array_df: DataFrame) -> DataFrame:
    """Explode each repeat's rank interval into its occurrences, split by suffix array partition."""
    partitions = suffix_array_df.groupBy(
        F.shiftright("rank", _PARTITION_SHIFT).alias("part")
    )
    partitions = partitions.agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
    partition_ids = F.sequence(
        F.shiftright("first_rank", _PARTITION_SHIFT),
        F.shiftright("last_rank", _PARTITION_SHIFT),
    )
    repeat_partitions_df = repeats_df.withColumn(
        "repeat_id", F.sha2("text", 256)
    ).withColumn("part", F.explode(partition_ids))
    ranks = F.explode(
        F.sequence(F.greatest("first_rank", "low"), F.least("last_rank", "high"))
    ).alias("rank")
    repeat_cols = "repeat_id", "length", "n_occurrences"
    suffixes_df = (
        repeat_partitions_df.join(partitions, "part")
        .select(*repeat_cols, ranks)
        .join(suffix_array_df, "rank")
    )
    return suffixes_df.select(
        *repeat_cols, "doc_id", F.explode("starts").alias("start"), "left"
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent `cuts` into spans and remove them from its text."""
    data, doc_offsets = arrays.to_bytes(chunk["text"])
    cut_starts, cut_lengths = chunk["cuts"].flatten().flatten()
    cut_indices = cut_starts.value_parent_indices().to_numpy()
    row_indices = chunk["cuts"].value_parent_indices().to_numpy()[cut_indices]
    starts = doc_offsets[row_indices] + cut_starts.flatten().to_numpy()
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(
        (starts + cut_lengths.to_numpy()[cut_indices])[order]
    )
    row_indices = row_indices[order]
    starts = starts[order]
    is_span_start = arrays.is_run_start(row_indices) | (
        starts > np.roll(running_max_end, 1)
    )
    row_indices = row_indices[is_span_start]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(row_indices, np.arange(len(doc_offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[row_indices], ends - doc_offsets[row_indices]],
        ["start", "end"],
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned_texts = arrays.to_binaries(
        data[keep_mask],
        doc_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    ).cast(pa.binary())
    columns = [
        chunk["doc_id"],
        np.diff(doc_offsets),
        arrays.to_lists(spans, span_offsets),
        cleaned_texts,
    ]
    return pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
