import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimledger.llm import search
from dimledger.llm.search import BlockIndex, Segment, quantize
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return create_local_df(spark, list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        top_hits = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        )


def test_top_k_matches_brute_force_with_multiple_segments_batches_and_ties(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (900, 6))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = BlockIndex.build(vectors_df, block_size=4, segment_cells=300)
    hits_df = index.top_k(vectors_df.filter("vec_id % 10 = 0"), batch_size=40)
    assert to_multiset(hits_df) == to_multiset(
        brute_force_top_k(matrix, range(0, 900, 10), 10)
    )


def test_search_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-100, 100, (30, 16))[
        rng.integers(0, 30, 3000)
    ] + rng.integers(-5, 5, (3000, 16))
    segment = Segment.of(
        BlockIndex.build(
            make_vectors_df(spark, enumerate(matrix.tolist()))
        ).blocks.toArrow(),
        16,
    )
    top_k = segment.search(matrix[:20], np.arange(20), 10)
    assert top_k.hits()[1].tolist() == [
        hit[2] for hit in brute_force_top_k(matrix, range(20), 10)
    ]
    assert top_k.n_scored.max() < len(segment.ids) / 3


@pytest.mark.parametrize("offset", [0, 1 << 25, 1 << 29])
@pytest.mark.parametrize("k", [1, 10, 500])
def test_scores_are_exact_within_and_beyond_float64_precision(offset, k, monkeypatch):
    monkeypatch.setattr(search, "_CELLS_AT_ONCE", 300)
    matrix = offset + np.random.default_rng(2).integers(-3, 4, (203, 5))
    vectors = pa.table(
        {"vec_id": range(203), "vector": matrix.tolist(), "segment": [0] * 203}
    )
    queries = pa.table(
        {
            "query_id": range(40),
            "vector": vectors["vector"][:40],
            "floor": pa.nulls(40, pa.int64()),
        }
    )
    hits = search._search_blocks(queries, search._build_blocks(vectors, 5, 4), 5, k)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(matrix, range(40), k)
    ]
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == expected


def test_search_skips_empty_segments(spark):
    matrix = np.array([[1, 2, 3], [3, 2, 1], [-1, 0, 1]])
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    assert to_multiset(
        BlockIndex.build(vectors_df, segment_cells=2).top_k(vectors_df)
    ) == to_multiset(brute_force_top_k(matrix, range(3), 10))


def test_search_ignores_invalid_vectors_and_deduplicates_rows(spark):
    rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (None, [9.0]),
        (3, None),
        (4, [1.0, None]),
    ]
    rows += [
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [0.0, 1.0, *[1.0] * 5000]),
    ]
    embeddings_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    quantized_df = with_clashing_columns(
        embeddings_df.withColumn("vector", quantize(F.col("embedding"), 4)),
        "score",
        "segment",
    )
    hits_df = BlockIndex.build(quantized_df).top_k(
        quantized_df.filter("vec_id in (0, 4)")
    )
    assert to_multiset(hits_df) == to_multiset(
        [(0, 1, 1, 8), (0, 2, 2, 0), (0, 3, 7, -8)]
    )


def test_top_k_handles_empty_inputs_and_raises_on_overflow(spark):
    overflow_df = make_vectors_df(spark, [(1, [1 << 40])])
    assert (
        BlockIndex.build(make_vectors_df(spark, [])).top_k(overflow_df).collect() == []
    )
    index = BlockIndex.build(overflow_df)
    assert index.top_k(make_vectors_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        index.top_k(overflow_df)
