"""Test that fingerprints match if and only if the rows are equal."""

from datetime import UTC, datetime

import pytest

from dimledger.functions.fingerprint import row_fingerprint
from dimledger.sources.literals import create_local_df


def compute_fingerprints(spark, rows, schema) -> list[str]:
    df = create_local_df(spark, rows, schema)
    return [
        fingerprint
        for (fingerprint,) in df.select(
            row_fingerprint(df.schema, df.columns)
        ).collect()
    ]


@pytest.mark.parametrize(
    ("column_type", "values"),
    [
        ("string", [None, "", "-", "NULL", "a", "A", "a ", "aa", "1:a", "0:"]),
        (
            "array<string>",
            [None, [], [None], [""], ["", ""], ["a", "b"], ["b", "a"], ["ab"]],
        ),
        (
            "struct<x int, y int>",
            [None, {"x": None, "y": None}, {"x": 1, "y": None}, {"x": None, "y": 1}],
        ),
        (
            "map<string, string>",
            [None, [], [("a", None)], [("a", "")], [("a", "b")], [("b", "a")]],
        ),
        ("double", [None, 0.0, float("nan"), float("inf"), 0.1, 0.1 + 1e-16]),
        (
            "timestamp",
            [
                None,
                datetime(2022, 1, 1, tzinfo=UTC),
                datetime(2022, 1, 1, microsecond=1, tzinfo=UTC),
            ],
        ),
        ("binary", [None, b"", b"\xfe", b"\xff"]),
    ],
)
def test_distinct_rows_have_distinct_fingerprints(spark, column_type, values):
    rows = [(left, right) for left in values for right in values]
    fingerprints = compute_fingerprints(
        spark, rows, f"a {column_type}, b {column_type}"
    )
    assert len(set(fingerprints)) == len(rows)
    assert {len(fingerprint) for fingerprint in fingerprints} == {64}


def test_equal_rows_have_same_fingerprint_regardless_of_representation(spark):
    assert compute_fingerprints(
        spark, [(1, 0.0, [(1, 2), (3, 4)])], "a int, b double, c map<int, int>"
    ) == compute_fingerprints(
        spark, [([(3, 4), (1, 2)], -0.0, 1)], "C map<int, int>, B float, A bigint"
    )
