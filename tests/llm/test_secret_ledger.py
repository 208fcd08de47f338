import hashlib
import random
import re

import pytest

from dimledger.llm import work
from dimledger.llm.secret_ledger import BASE_RULES, RULES, BlobLedger, SecretRule
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

# All keys, tokens and passwords in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "sample",
        " ",
        "\n",
        "é🙂",
    ),
    *(HEX, HEX[:23], HEX.upper(), ACCESS, ACCESS[:19]),
    *("ftp://user:sample@host", "Bearer ", "eyJmadeup00.madeup0000.madeup0000"),
]


def find_expected_secrets(text, rules=RULES):
    findings = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(findings)]


def redact_expected_secrets(text):
    characters = list(text)
    for start, end, _ in find_expected_secrets(text):
        characters[start:end] = "\1" * (end - start)
    return re.sub("\1+", "[REDACTED]", "".join(characters))


def test_findings_and_redactions_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        f"é {HEX} " * 20_000,
        "x -----BEGIN PRIVATE KEY----- y",
    ]
    rows = [*enumerate(texts), (None, HEX), (None, HEX)]
    docs_df = with_clashing_columns(documents(spark, rows), "blob", "findings", "row")
    ledger = BlobLedger(spark, str(tmp_path))

    scanned_df = ledger.scan(docs_df)
    expected = [
        (
            doc_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
            *find_expected_secrets(text),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.blob, *map(tuple, row.findings))
        for row in scanned_df.collect()
    ) == to_multiset(expected)
    redacted_df = ledger.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text", "blob")) == to_multiset(
        (doc_id, text and redact_expected_secrets(text), "mine")
        for doc_id, text in rows
    )


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_all_paths(
    spark, tmp_path
):
    def make_history_df(*rows):
        return create_local_df(spark, rows, "path string, revision int, text string")

    initial_rows = [
        ("a.cfg", 1, f"id {ACCESS}"),
        ("a.cfg", 2, "id PIN1234"),
        ("copy.cfg", 2, f"id {ACCESS}"),
    ]
    updated_df = make_history_df(
        *initial_rows, ("a.cfg", 3, f"id {ACCESS}"), ("b.cfg", 3, "nothing")
    )
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    assert [
        ledger.update(make_history_df(*initial_rows)),
        ledger.update(updated_df),
        ledger.update(updated_df),
    ] == [6, 3, 0]

    revised_ledger = BlobLedger(
        spark, str(tmp_path), [*BASE_RULES[:2], SecretRule("pin", r"PIN\d+")]
    )
    assert revised_ledger.update(updated_df) == 3
    findings_df = revised_ledger.scan(updated_df, ["path", "revision"]).selectExpr(
        "path", "revision", "inline(findings)"
    )
    locations = [("a.cfg", 1), ("copy.cfg", 2), ("a.cfg", 3)]
    assert to_multiset(findings_df) == to_multiset(
        [
            *((*location, 3, 23, "access") for location in locations),
            ("a.cfg", 2, 3, 10, "pin"),
        ]
    )
    assert to_multiset(
        ledger.scan(updated_df, ["path"]).selectExpr("explode(findings.kind)")
    ) == to_multiset([("access",)] * 3)


def test_small_batch_reads_only_matching_entries_from_large_ledger(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(work, "MAX_BROADCAST_BYTES", 1000)
    texts = [f"{i} {HEX}" for i in range(100)]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    original_read = BlobLedger._read
    row_counts = {}
    assert (
        ledger.scan(documents(spark, texts * 2)).filter("size(findings) = 1").count()
        == 200
    )

    def read_and_count(self, table, blobs):
        row_counts[table] = original_read(self, table, blobs).count()
        return original_read(self, table, blobs)

    monkeypatch.setattr(BlobLedger, "_read", read_and_count)
    findings_df = ledger.scan(documents(spark, [texts[7], ACCESS, "calm"])).selectExpr(
        "doc_id", "inline(findings)"
    )
    assert to_multiset(findings_df) == to_multiset(
        [(0, 2, 34, "hex"), (1, 0, 20, "access")]
    )
    assert row_counts == {"scanned": 1, "findings": 2}


def test_length_column_is_updated_only_for_redacted_rows(spark, tmp_path):
    clean_rows = [("calm", None), ("calm", 99), (None, 3)]
    docs_df = create_local_df(
        spark, [*clean_rows, (f"é {ACCESS}", None)], "text string, n int"
    )
    result_df = BlobLedger(spark, str(tmp_path), BASE_RULES).redact(
        docs_df, "*", length_column="n"
    )
    assert result_df.dtypes == docs_df.dtypes and to_multiset(result_df) == to_multiset(
        [*clean_rows, ("é *", 3)]
    )


def test_retrying_interrupted_scan_does_not_duplicate_findings(
    spark, tmp_path, monkeypatch
):
    ledger = BlobLedger(spark, str(tmp_path))
    docs_df = documents(spark, [HEX])
    original_append = BlobLedger._append

    def fail_on_scanned_append(self, table, df):
        if table == "scanned":
            raise InterruptedError
        original_append(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BlobLedger, "_append", fail_on_scanned_append)
        ledger.update(docs_df)
    assert [tuple(finding) for finding in ledger.scan(docs_df).first().findings] == [
        (0, 32, "hex")
    ]


def test_empty_input_returns_no_findings(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    assert (
        ledger.scan(documents(spark, [])).collect()
        == ledger.redact(documents(spark, [])).collect()
        == []
    )
