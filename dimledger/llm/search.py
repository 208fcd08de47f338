"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. The index is hash-partitioned into segments. Within a segment,
vectors are ordered by similarity and split into blocks, each with a forward index and the minimum and
maximum weight of every term. These give an upper bound on any score in the block, so a query visits blocks
in descending bound order and stops at the first whose bound is below its k-th best score.

Query batches are searched in rounds over an increasing number of segments. The k-th score from earlier
rounds is the pruning threshold for the next, so each round returns only a few times k candidates per query.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.llm import arrays
from dimledger.llm.work import Workspace, stored, ship_package_to_executors
from dimledger.sources.literals import create_local_df

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_BLOCKS_SCHEMA = "segment long, ids array<long>, lows array<long>, highs array<long>, forward array<long>"
_NO_THRESHOLD = np.iinfo(np.int64).min
_ROUND_GROWTH_FACTOR = 8
# Approximate number of block bounds and top-k entries a task holds in memory, regardless of segment size.
_CELLS_AT_ONCE = 1 << 21


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x); return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class BlockIndex:
    """Blocks of integer vectors, persisted in the shared folder. `magnitude` is the largest absolute component."""

    blocks: DataFrame
    n_segments: int
    n_terms: int
    magnitude: int

    @staticmethod
    def build(
        vectors_df: DataFrame, block_size: int = 16, segment_cells: int = 1 << 20
    ) -> "BlockIndex":
        """Index `vec_id, vector` rows in segments of about `segment_cells` components.

        Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically
        largest vector is kept. Short vectors are zero-padded, and other columns are ignored.
        """
        ship_package_to_executors(vectors_df.sparkSession)
        with Workspace(vectors_df.sparkSession, "block-index") as workspace:
            valid_df = workspace.save(_clean_vectors(vectors_df))
            n_rows, n_terms, magnitude = _get_vector_stats(valid_df)
            n_segments = max(math.ceil(n_rows * n_terms / segment_cells), 1)
            segments = valid_df.withColumn(
                "segment", F.pmod(F.xxhash64("vec_id"), F.lit(n_segments))
            ).groupBy("segment")
            blocks_df = segments.applyInArrow(
                lambda rows: _build_blocks(rows, n_terms, block_size), _BLOCKS_SCHEMA
            )
            return BlockIndex(
                stored(blocks_df, "blocks"), n_segments, n_terms, magnitude
            )

    def top_k(
        self, queries_df: DataFrame, k: int = 10, batch_size: int = 4096
    ) -> DataFrame:
        """Return up to `k` best matches for each `vec_id, vector` query as `query_id, rank, vec_id, score`.

        Self-matches (same id) are excluded, and ties go to the smaller id. Invalid or duplicate queries are
        handled as in `build`. Raises ValueError if scores could overflow 64 bits.
        """
        spark = queries_df.sparkSession
        with Workspace(spark, "block-search") as workspace:
            valid_df = workspace.save(_clean_vectors(queries_df))
            n_queries, _, magnitude = _get_vector_stats(valid_df)
            if k < 1 or magnitude * self.magnitude * self.n_terms >= 1 << 63:
                raise ValueError(
                    "k must be positive, and components small enough for scores to fit 64 bits"
                )
            n_batches = max(math.ceil(n_queries / batch_size), 1)
            batch_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)).alias("batch")
            batched_df = valid_df.select(
                F.col("vec_id").alias("query_id"), "vector", batch_id
            )

            rank = (
                F.row_number()
                .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
                .alias("rank")
            )
            top_k_df, start = create_local_df(spark, [], f"{_HITS_SCHEMA}, rank int"), 0
            while start < self.n_segments:
                end = min(max(start * _ROUND_GROWTH_FACTOR, 1), self.n_segments)
                thresholds_df = top_k_df.filter(F.col("rank") == k).select(
                    "query_id", F.col("score").alias("floor")
                )
                hits_df = self._search(
                    batched_df.join(thresholds_df, "query_id", "left"),
                    n_batches,
                    range(start, end),
                    k,
                )
                ranked_df = hits_df.unionByName(top_k_df.drop("rank")).select(
                    "query_id", rank, "vec_id", "score"
                )
                top_k_df, start = (
                    workspace.save(ranked_df.filter(F.col("rank") <= k)),
                    end,
                )
            return stored(top_k_df, "top-k")

    def _search(
        self, queries_df: DataFrame, n_batches: int, segments: range, k: int
    ) -> DataFrame:
        """Cogroup every query batch with every segment in `segments` and search each pair."""
        query_groups = queries_df.withColumn(
            "segment", _explode_range(segments)
        ).groupBy("segment", "batch")
        blocks_df = self.blocks.filter(
            F.col("segment").between(segments[0], segments[-1])
        )
        block_groups = blocks_df.withColumn(
            "batch", _explode_range(range(n_batches))
        ).groupBy("segment", "batch")
        n_terms = self.n_terms
        return query_groups.cogroup(block_groups).applyInArrow(
            lambda batch, segment: _search_blocks(batch, segment, n_terms, k),
            _HITS_SCHEMA,
        )


class TopKState:
    """Per-query search state: the current top `k` rows, the pruning threshold and the number of blocks scored."""

    def __init__(
        self, query_ids: np.ndarray, k: int, thresholds: np.ndarray | int
    ) -> None:
        self._own_ids = query_ids
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self._scores = np.full((len(query_ids), k), _NO_THRESHOLD)
        self.floors = np.full(len(query_ids), thresholds)
        self.n_scored = np.zeros(len(query_ids), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge one block's scores into the top k. `scores` has shape `(len(ids), len(query_indices))`."""
        self.n_scored[query_indices] += 1
        meets_threshold = (
            scores.max(axis=0).astype(np.int64) >= self.floors[query_indices]
        )
        if not meets_threshold.any():
            return
        query_indices = query_indices[meets_threshold]
        scores = scores.T[meets_threshold].astype(np.int64)
        scores[ids == self._own_ids[query_indices, None]] = _NO_THRESHOLD
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        # Bitwise NOT reverses the sort order like negation, but cannot overflow.
        top_indices = (
            np.arange(len(query_indices))[:, None],
            np.lexsort((ids, ~scores))[:, : self._ids.shape[1]],
        )
        self._ids[query_indices], self._scores[query_indices] = (
            ids[top_indices],
            scores[top_indices],
        )
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self._scores[query_indices, -1]
        )

    def hits(self) -> np.ndarray:
        """Return hits that meet their threshold as a 3 x n array of query id, row id and score, best first per query."""
        hit_indices = np.nonzero(
            (self._scores >= self.floors[:, None]) & (self._scores > _NO_THRESHOLD)
        )
        return np.stack(
            [
                self._own_ids[hit_indices[0]],
                self._ids[hit_indices],
                self._scores[hit_indices],
            ]
        )


class Segment(NamedTuple):
    """The blocks searched by one task, padded to a uniform size; `sizes` holds their unpadded row counts."""

    ids: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    forward: np.ndarray

    @staticmethod
    def of(blocks: pa.Table, n_terms: int) -> "Segment":
        """Build a segment from rows of `BlockIndex.blocks`."""
        sizes = pc.list_value_length(blocks["ids"]).to_numpy()
        max_size = int(sizes.max(initial=0))
        forward = _to_matrix(blocks["forward"], max_size * n_terms).reshape(
            len(blocks), max_size, n_terms
        )
        term_bounds = _to_matrix(blocks["lows"], n_terms), _to_matrix(
            blocks["highs"], n_terms
        )
        return Segment(
            _to_matrix(blocks["ids"], max_size), sizes, *term_bounds, forward
        )

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = _NO_THRESHOLD,
    ) -> TopKState:
        """For each row of `queries`, find the top `k` indexed rows that meet its score threshold.

        The number of blocks visited per query doubles at each step, which keeps the step count low and at
        most doubles the work. All queries that visit a block are scored in a single matrix product.
        """
        magnitude = int(np.abs(self.forward).max(initial=0)) * int(
            np.abs(queries).max(initial=0)
        )
        # Matrix products are much faster in float64 than int64, and exact as long as sums stay below 2^53.
        dtype = np.float64 if magnitude * queries.shape[1] < 1 << 53 else np.int64
        queries = queries.astype(dtype)
        forward = self.forward.astype(dtype)
        upper_bounds = (
            np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        ).astype(np.int64)
        block_order = np.argsort(-upper_bounds, axis=1)
        state = TopKState(query_ids, min(k, self.ids.size), thresholds)
        for step in range(len(self.ids).bit_length()):
            candidate_blocks = block_order[:, 2**step - 1 : 2 ** (step + 1) - 1]
            meets_threshold = (
                np.take_along_axis(upper_bounds, candidate_blocks, axis=1)
                >= state.floors[:, None]
            )
            if not meets_threshold.any():
                break
            visit_mask = np.zeros((len(self.ids), len(queries)), bool)
            np.put_along_axis(visit_mask.T, candidate_blocks, meets_threshold, axis=1)
            for block_idx in np.flatnonzero(visit_mask.any(axis=1)):
                query_indices = np.flatnonzero(visit_mask[block_idx])
                size = self.sizes[block_idx]
                state.offer(
                    query_indices,
                    self.ids[block_idx, :size],
                    forward[block_idx, :size] @ queries[query_indices].T,
                )
        return state


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    non_null_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return non_null_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _get_vector_stats(vectors_df: DataFrame) -> tuple[int, int, int]:
    """Return the row count, the maximum vector length and the largest absolute component."""
    aggregates = (
        F.count("*"),
        F.max(F.size("vector")),
        F.min(F.array_min("vector")),
        F.max(F.array_max("vector")),
    )
    n_rows, n_terms, min_value, max_value = vectors_df.agg(*aggregates).first()
    return n_rows, n_terms or 1, max(abs(min_value or 0), abs(max_value or 0))


def _explode_range(values: range) -> Column:
    return F.explode(
        F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1]).cast("long"))
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to an integer matrix, truncating or zero-padding each row to `width`."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def _build_blocks(rows: pa.Table, n_terms: int, block_size: int) -> pa.Table:
    vectors = _to_matrix(rows["vector"], n_terms)
    order = _order_by_similarity(
        vectors.astype(np.float64), np.argsort(rows["vec_id"].to_numpy()), block_size
    )
    vectors = vectors[order]
    block_starts = np.arange(0, len(order), block_size)
    block_offsets = np.append(block_starts, len(order))
    term_offsets = np.arange(len(block_starts) + 1) * n_terms
    return pa.table(
        {
            "segment": rows["segment"][: len(block_starts)],
            "ids": arrays.to_lists(rows["vec_id"].to_numpy()[order], block_offsets),
            "lows": arrays.to_lists(
                np.minimum.reduceat(vectors, block_starts).ravel(), term_offsets
            ),
            "highs": arrays.to_lists(
                np.maximum.reduceat(vectors, block_starts).ravel(), term_offsets
            ),
            "forward": arrays.to_lists(vectors.ravel(), block_offsets * n_terms),
        }
    )


def _order_by_similarity(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Order `indices` for tight block bounds by recursively bisecting along the axis between two distant vectors."""
    if len(indices) <= block_size:
        return indices
    centred = vectors[indices] - vectors[indices].mean(axis=0)
    farthest = centred[np.argmax((centred**2).sum(axis=1))]
    sorted_indices = indices[
        np.argsort(
            centred @ (farthest - centred[np.argmin(centred @ farthest)]), kind="stable"
        )
    ]
    halves = np.split(
        sorted_indices, [math.ceil(len(indices) / block_size) // 2 * block_size]
    )
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_size) for half in halves]
    )


def _search_blocks(
    queries: pa.Table, blocks: pa.Table, n_terms: int, k: int
) -> pa.Table:
    segment = Segment.of(blocks, n_terms)
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["floor"].fill_null(_NO_THRESHOLD).to_numpy()
    vectors = _to_matrix(queries["vector"], n_terms)
    chunk_size = max(_CELLS_AT_ONCE // (len(blocks) + k), 1)
    hits = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        hits.append(
            segment.search(
                vectors[chunk], query_ids[chunk], k, thresholds[chunk]
            ).hits()
        )
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
    )
