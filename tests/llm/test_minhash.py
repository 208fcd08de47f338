from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dimledger.llm import minhash, work
from dimledger.llm.components import connected_components
from dimledger.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicates,
    compute_shingle_sets,
    compute_signatures,
)
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, is_candidate=lambda i, j: True):
    shingle_sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if (
            n_shared
            and 100 * n_shared >= 75 * len(shingle_sets[i] | shingle_sets[j])
            and is_candidate(i, j)
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_near_duplicate_clusters_match_brute_force(spark):
    base_text = prose(1, 150)
    long_text = prose(2, 60_000)
    boilerplate = prose(3, 80)
    chain = [prose(4, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(60)),
        *(f"{boilerplate} {prose(100 + seed, 8 + seed)}" for seed in range(40)),
        *chain[::2],
        *chain[1::2],
        *(
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\t "),
            long_text,
            replace_random_words(long_text, 1, 500),
        ),
        *("a b c d e f g", "A b c d e f g h", "a b", "A  B", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
    ]
    assert to_multiset(near_duplicates(documents(spark, texts))) == to_multiset(
        brute_force_clusters(texts)
    )


def test_star_edges_preserve_bucket_matches_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(work, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 3000)
    shared_prefix = prose(5, 120)
    texts = [
        f"{shared_prefix} {prose(200 + doc_id % 30, 40)} end{doc_id}"
        for doc_id in range(60)
    ]
    bucket_keys = compute_signatures(*compute_shingle_sets(pa.array(texts), 5), 1)[:, 0]
    expected = brute_force_clusters(
        texts, lambda i, j: bucket_keys[i] == bucket_keys[j]
    )
    assert np.unique(bucket_keys, return_counts=True)[1].max() > 10
    assert to_multiset(
        near_duplicates(documents(spark, texts), MinHashConfig(bands=1, band_size=1))
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_words", [12, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    errors = []
    for seed in range(40):
        pair = [
            prose(seed, n_words),
            replace_random_words(prose(seed, n_words), seed, 1 + n_words // 40),
        ]
        left_signature, right_signature = compute_signatures(
            *compute_shingle_sets(pa.array(pair), 5), 240
        )
        left, right = map(shingles, pair)
        errors.append(
            np.mean(left_signature == right_signature)
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


def test_drop_near_duplicates_removes_duplicate_rows_and_preserves_columns(spark):
    text = prose(6, 50)
    rows = [
        (3, text),
        (3, text),
        (-7, text),
        (None, text),
        (9, None),
        (9, None),
        (10, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "kept", "component_id", "bucket", "row"
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(-7, "mine"), (9, "mine"), (10, "mine")]
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_long_shuffled_path_forms_single_component(spark):
    nodes = np.random.default_rng(0).permutation(100).tolist()
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 400), (600, 600)], "one long, other long"
    )
    with work.Workspace(spark, "test") as workspace:
        assert to_multiset(connected_components(edges_df, workspace)) == to_multiset(
            [*((node, 0) for node in range(1, 100)), (500, 400)]
        )
