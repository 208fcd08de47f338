"""Pack document chunks into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared
chunk lengths). Chunks are placed longest first. Among the sequences that satisfy all three limits, a
chunk is assigned to the one with the smallest residual norm or, with the dot-product strategy, the one
whose remaining capacity best aligns with the chunk's demand.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm.work import (
    Workspace,
    stored,
    ship_package_to_executors,
    with_prefix_sum,
)


class FitStrategy(StrEnum):
    """Heuristic for choosing among the sequences with enough capacity for a chunk."""

    RESIDUAL_NORM = "residual_norm"
    DOT_PRODUCT = "dot_product"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits, and the fit-cost weights for tokens, documents and attention.

    `max_attention` defaults to the cost of one full-length chunk. Each task packs a pool of at most
    `pool_size` chunks; each pool can leave one sequence partially filled.
    """

    max_tokens: int = 2048
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    fit: FitStrategy = FitStrategy.RESIDUAL_NORM
    pool_size: int = 16384

    def __post_init__(self) -> None:
        if (
            min(*self.capacity, self.pool_size) < 1
            or min(self.weights) < 0
            or not any(self.weights)
        ):
            raise ValueError(
                f"capacities must be positive and weights not negative or all zero: {self}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The token, document and attention-cost limits of a sequence."""
        attention_limit = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention_limit

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that satisfies every capacity limit."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def pack(
    chunks_df: DataFrame,
    config: PackingConfig = PackingConfig(),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on chunks with columns `doc_id, piece, length`.

    Pools are contiguous in `order` and sequence ids increase across pools, so curriculum order is
    preserved. Without `order`, chunks are assigned to pools by hash. Duplicate rows are packed separately,
    ties go to the earlier chunk and sequence, and empty input gives empty output. Raises ValueError if a
    length is null, not positive or greater than `config.longest_piece`.
    """
    spark = chunks_df.sparkSession
    row_id_col = f"_row_{uuid4().hex}"
    ship_package_to_executors(spark)
    indexed_df = stored(
        chunks_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    is_valid_length = F.col("length").between(1, config.longest_piece)
    n_chunks, n_valid = indexed_df.agg(
        F.count("*"), F.count_if(is_valid_length)
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces are not between 1 and {config.longest_piece} tokens long"
        )
    pool_size = (
        math.ceil(n_chunks / math.ceil(n_chunks / config.pool_size)) if n_chunks else 1
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("place")
        sequence_ids, offsets = pack_best_fit(pool["length"].to_numpy(), config)
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": pool["place"][0].as_py() + sequence_ids,
                "offset": offsets,
            }
        )

    sort_keys = [*order, F.xxhash64("doc_id", "piece"), "length"]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    with Workspace(spark, "packing") as workspace:
        keys_df = indexed_df.select(
            *sort_keys, row_id_col, F.col("length").cast("long")
        ).toDF(*key_names, row_id_col, "length")
        ordered_df = with_prefix_sum(
            keys_df, [*key_names, row_id_col], F.lit(1), "place", workspace
        ).drop(*key_names)
        pools = ordered_df.withColumn("pool", F.expr(f"place div {pool_size}")).groupBy(
            "pool"
        )
        placements_df = stored(
            pools.applyInArrow(
                pack_pool, f"{row_id_col} long, sequence_id long, offset long"
            ),
            "placements",
        )
    # Use a shuffle hash join to avoid sorting the chunks, which carry the token payload.
    return indexed_df.join(placements_df.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated token `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each chunk's zero-based sequence id and its offset within that sequence."""
    capacity = np.array(config.capacity)
    scale = np.array(config.weights) / capacity.astype(float) ** 2
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for chunk_idx in np.argsort(-lengths, kind="stable").tolist():
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2])
        feasible = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            sequence_id = feasible[
                _fit_cost(
                    remaining.take(feasible, axis=1).astype(float),
                    demand,
                    scale,
                    config.fit,
                ).argmin()
            ]
        else:
            sequence_id, n_open = n_open, n_open + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            capacity[0] - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets


def _fit_cost(
    remaining: np.ndarray, demand: np.ndarray, scale: np.ndarray, strategy: FitStrategy
) -> np.ndarray:
    """Return the cost of placing `demand` in each sequence (a column of `remaining`); lower is better."""
    if strategy == FitStrategy.DOT_PRODUCT:
        return -((scale * demand) @ remaining) / np.sqrt(scale @ remaining**2)
    return scale @ (remaining - demand[:, None]) ** 2
