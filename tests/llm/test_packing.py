import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimledger.llm import tokens
from dimledger.llm.packing import (
    FitStrategy,
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from dimledger.llm.queries import get_tokenizer_path
from dimledger.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

FRAGMENTS = [
    *"ab sT'.,!1\n\t\ré漢🙂 \u0085  　᠎\x1c",
    "  ",
    "'ll",
    "'s",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_uncached_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_ENTRIES", 20)
    path = Path(get_tokenizer_path()).with_name(name)
    encoder = tokens.CachingEncoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in np.split(token_ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_packed_sequences_round_trip_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 * seed) for seed in range(60)),
        prose(0, 30_000),
        " a" * 2047,
        " a" * 2048,
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "length", "piece", "ids")
    packed_df = pack(tokens.tokenize_documents(docs_df, get_tokenizer_path()))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 2048
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert restored == dict(enumerate(expected))
    sequence_lengths = [len(token_ids) for token_ids in sequences.values()]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) == sum(
        map(len, expected)
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


@pytest.mark.parametrize("fit", FitStrategy)
def test_packing_respects_all_capacity_limits(fit):
    config = PackingConfig(
        max_tokens=100, max_documents=4, max_attention=4000, weights=(1, 1, 1), fit=fit
    )
    lengths = np.random.default_rng(0).integers(1, config.longest_piece + 1, 600)
    sequence_ids, _ = pack_best_fit(lengths, config)
    loads = np.array([np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)])
    assert (loads.max(axis=1) <= config.capacity).all()
    assert loads.shape[1] <= 1.25 * (loads.sum(axis=1) / config.capacity).max()


def test_weights_select_among_feasible_sequences():
    lengths = np.array([70, 40, 40, 10])
    assert pack_best_fit(lengths, PackingConfig(100, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, PackingConfig(100, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_pools_follow_sort_order_and_split_duplicate_rows(spark):
    rows = [(None if i % 2 else 7, 0, 5, i // 20) for i in range(60)]
    pieces_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, phase int"
    )
    packed_df = pack(
        with_clashing_columns(pieces_df, "offset", "place", "pool"),
        PackingConfig(10, pool_size=10),
        ["phase"],
    )
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()
    assert [(row.phase, row.offset, row.pool) for row in packed_rows] == [
        (i // 20, i % 2 * 5, "mine") for i in range(60)
    ]


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(
            tokens.tokenize_documents(documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_local_df(
                spark,
                [(1, 0, 2049), (2, 0, None)],
                "doc_id long, piece int, length long",
            )
        )
