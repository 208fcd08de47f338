"""Integration tests for the production query settings and the pipeline, run against the corpus tables."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dimledger.llm import queries, queries_sql, work
from dimledger.llm.secret_ledger import BASE_RULES
from dimledger.sources.folders import Folder
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset, connect_duckdb
from tests.llm.corpus import WORD_PATTERN, prose, with_clashing_columns
from tests.llm.test_minhash import brute_force_clusters
from tests.llm.test_repeats import brute_force_repeated_spans
from tests.llm.test_search import brute_force_top_k
from tests.llm.test_secret_ledger import find_expected_secrets, redact_expected_secrets
from tests.llm.test_thresholds import reference_text_counts


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return [
        row.text
        for row in queries.read(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def stated(data_root):
    connection = connect_duckdb(data_root / "sf0.01")
    return lambda sql: to_multiset(connection.sql(sql).fetchall())


def compute_agreement_rate(spark, data_dir, predictions_df, condition):
    labelled_df = predictions_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    return labelled_df.selectExpr(f"avg(int({condition}))").first()[0]


def test_near_duplicates(spark, data_dir, texts, stated):
    assert (
        to_multiset(queries.near_duplicates(spark, data_dir))
        == to_multiset(brute_force_clusters(texts))
        == stated(queries_sql.NEAR_DUPLICATES)
    )


def test_repeated_passages(spark, data_dir, texts, stated):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force_repeated_spans(
            texts, 50
        ).items()
    ]
    assert (
        to_multiset(queries.repeated_passages(spark, data_dir))
        == to_multiset(expected)
        == stated(queries_sql.REPEATED_PASSAGES)
    )


def test_secret_findings(spark, data_dir, texts):
    rows = queries.secret_findings(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        base_findings = [
            f"{kind}:{start}:{end}"
            for start, end, kind in find_expected_secrets(text, BASE_RULES)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(base_findings).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_findings) and set(
            base_findings
        ) <= set(row.spans.split(","))


def test_quality_verdicts(spark, data_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    for row, text in zip(verdicts_df.orderBy("doc_id").collect(), texts, strict=True):
        assert all(
            row[name] == count
            for name, count in reference_text_counts(text).items()
            if name in row
        )
    assert (
        compute_agreement_rate(
            spark, data_dir, verdicts_df.filter("n_words >= 50"), "kept = (quality = 1)"
        )
        > 0.95
    )


def test_quality_scores_agree_with_unseen_labels(spark, data_dir):
    assert (
        compute_agreement_rate(
            spark,
            data_dir,
            queries.quality_scores(spark, data_dir),
            "kept = (quality = 1)",
        )
        > 0.97
    )


def test_toxicity_scores_on_held_out_documents(spark, data_dir):
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out_df.collect()
    )
    assert (
        compute_agreement_rate(spark, data_dir, held_out_df, "predicted = toxic") > 0.95
    )


def test_nearest_vectors(spark, data_dir, stated):
    rows = queries.read(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.floor(1024 * np.array([row.embedding for row in rows])).astype(np.int64)
    expected = to_multiset(brute_force_top_k(matrix, range(0, len(rows), 100), 10))
    assert (
        to_multiset(queries.nearest_vectors(spark, data_dir))
        == expected
        == stated(queries_sql.NEAREST_VECTORS)
    )


def test_page_texts_exclude_scripts_and_styles(spark, data_dir):
    pages_df = queries.page_texts(spark, data_dir)
    valid_df = pages_df.filter(
        "text like '%©%' and text not like '%track(%' and text not like '%margin:%'"
    )
    assert valid_df.count() == queries.read(spark, data_dir, "pages").count()


def test_source_mixture(spark, data_dir, texts):
    usage_df = queries.source_mixture(spark, data_dir)
    assert [row.size for row in usage_df.orderBy("doc_id").collect()] == [
        len(WORD_PATTERN.findall(text)) for text in texts
    ]
    source_stats = (
        usage_df.groupBy("source", "target")
        .agg({"taken": "sum", "size": "max"})
        .collect()
    )
    assert all(
        abs(row["sum(taken)"] - row.target) <= row["max(size)"] / 2
        for row in source_stats
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        len(WORD_PATTERN.findall(" ".join(texts)))
    )


@pytest.mark.parametrize("broadcast_bytes", [work.MAX_BROADCAST_BYTES, -1])
def test_pipeline_stages_produce_expected_output_with_edge_case_rows(
    spark, data_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(work, "MAX_BROADCAST_BYTES", broadcast_bytes)
    source_df = queries.read(spark, data_dir, "documents")
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (None, prose(1, 60), "en", "src1", 1),
    ]
    edge_case_rows += [(-3, prose(2, 30_000), None, None, None)] * 2
    docs_df = source_df.union(
        create_local_df(spark, edge_case_rows, source_df.schema.toDDL())
    )
    outputs = [
        with_clashing_columns(
            docs_df, "score", "kept", "blob", "position", "place", "length"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], data_dir).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    non_toxic, deduplicated, redacted, sampled, pieces = (
        output.collect() for output in outputs[1:]
    )

    labels = queries.read(spark, data_dir, "labels").collect()
    retained_counts = Counter(
        label.toxic
        for label in labels
        if label.doc_id in {row.doc_id for row in non_toxic}
    )
    assert retained_counts[0] >= 0.99 * sum(
        1 - label.toxic for label in labels
    ) and retained_counts[1] <= 0.01 * len(labels)
    texts_by_id = dict(
        sorted(
            {
                row.doc_id: row.text for row in non_toxic if row.doc_id is not None
            }.items()
        )
    )
    expected_doc_ids = [
        doc_id
        for doc_id, assignment in zip(
            texts_by_id, brute_force_clusters(list(texts_by_id.values())), strict=True
        )
        if assignment[-1]
    ]
    assert sorted(row.doc_id for row in deduplicated) == expected_doc_ids
    assert {row.doc_id: row.text for row in redacted} == {
        row.doc_id: row.text and redact_expected_secrets(row.text)
        for row in deduplicated
    }
    sample_counts = Counter(row.doc_id for row in sampled)
    assert set(sampled) < set(redacted) and 1 < max(sample_counts.values()) <= 3

    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    sequence_lengths = defaultdict(int)
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        for row in set(sampled)
    }
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(len(token_ids[doc_id]) * n for doc_id, n in sample_counts.items())
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_pipeline_handles_empty_tables_and_retains_only_result_and_ledger(
    spark, data_dir, tmp_path
):
    for table in ("documents", "labels"):
        queries.read(spark, data_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    work.ship_package_to_executors(spark)
    checkpoint_dir = Folder.at(spark, spark.conf.get("spark.checkpoint.dir"))
    existing_names = set(checkpoint_dir.names())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    new_prefixes = sorted(
        name.rpartition("-")[0] for name in set(checkpoint_dir.names()) - existing_names
    )
    assert new_prefixes == ["corpus-after-packing", "secret-ledger"]
