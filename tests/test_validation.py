"""Tests that each validation rule rejects invalid input and that rejected loads have no side effects."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dimledger import FAR_FUTURE, call_load, load, validate
from dimledger.functions.schemas import is_widening_cast
from dimledger.operators.structure import find_schema_issues
from dimledger.operators.validation import DATA_RULES
from tests.helpers import (
    FIRST_BATCH,
    HISTORY_SCHEMA,
    SECOND_BATCH,
    STAGING,
    STORES,
    to_multiset,
    history,
    october_date,
    staging,
    stored,
)

LOADED_ROWS = [(*row, october_date(26), FAR_FUTURE, "Y") for row in FIRST_BATCH]


@pytest.mark.parametrize(
    ("source", "target", "changes", "rules"),
    [
        (STAGING, HISTORY_SCHEMA, {}, set()),
        (STAGING, HISTORY_SCHEMA.removesuffix(", active_flag string"), {}, set()),
        ("struct<>", HISTORY_SCHEMA, {}, {"key_not_in_source", "column_mismatch"}),
        (
            STAGING,
            "struct<>",
            {},
            {"start_column", "end_column", "key_not_in_target", "column_mismatch"},
        ),
        (STAGING, HISTORY_SCHEMA, {"start": " "}, {"start_column", "column_mismatch"}),
        (STAGING, HISTORY_SCHEMA.replace("end_date date,", ""), {}, {"end_column"}),
        (
            STAGING,
            HISTORY_SCHEMA.replace("end_date date", "end_date string"),
            {},
            {"end_column"},
        ),
        (
            STAGING,
            HISTORY_SCHEMA.replace("flag string", "flag boolean"),
            {},
            {"flag_column"},
        ),
        (
            STAGING,
            HISTORY_SCHEMA,
            {"end": "start_date"},
            {"audit_columns", "column_mismatch"},
        ),
        (STAGING, HISTORY_SCHEMA, {"keys": []}, {"key_count"}),
        (
            STAGING,
            HISTORY_SCHEMA,
            {"keys": ["region_id"]},
            {"key_not_in_source", "key_not_in_target"},
        ),
        (f"{STAGING}, manager string", HISTORY_SCHEMA, {}, {"column_mismatch"}),
        (STAGING.replace("bigint", "string"), HISTORY_SCHEMA, {}, {"column_type"}),
    ],
)
def test_schema_rules(spark, source, target, changes, rules):
    issues = find_schema_issues(
        StructType.fromDDL(source),
        StructType.fromDDL(target),
        replace(STORES, **changes),
    )
    assert {issue.rule for issue in issues} == rules


@pytest.mark.parametrize(
    ("narrow", "wide"),
    [
        ("int", "bigint"),
        ("int", "double"),
        ("int", "decimal(12,2)"),
        ("float", "double"),
        ("decimal(5,2)", "decimal(7,3)"),
        ("array<struct<a smallint>>", "array<struct<A int>>"),
        ("map<string, int>", "map<string, bigint>"),
    ],
)
def test_widening_casts_are_asymmetric(spark, narrow, wide):
    assert is_widening_cast(DataType.fromDDL(narrow), DataType.fromDDL(wide))
    assert not is_widening_cast(DataType.fromDDL(wide), DataType.fromDDL(narrow))


@pytest.mark.parametrize(
    ("left", "right"), [("bigint", "double"), ("decimal(5,2)", "decimal(5,3)")]
)
def test_lossy_casts_are_not_widening(spark, left, right):
    assert not is_widening_cast(DataType.fromDDL(left), DataType.fromDDL(right))


@pytest.mark.parametrize(
    ("extra_source", "extra_history", "day", "open_end", "violations"),
    [
        ([], [], 25, FAR_FUTURE, {"start_after_run_date": 5}),
        (
            [],
            [("A0001", "x", 1, october_date(1), None, "N")],
            27,
            FAR_FUTURE,
            {"target_duplicate_current": 1},
        ),
        (
            [],
            [(None, "x", 1, october_date(1), None, "Y")] * 2,
            27,
            FAR_FUTURE,
            {"target_null_key": 2},
        ),
        (SECOND_BATCH[:1] * 3, [], 27, FAR_FUTURE, {"source_duplicate_key": 1}),
        ([(None, "x", 1)], [], 27, FAR_FUTURE, {"source_null_key": 1}),
        (
            [],
            [],
            27,
            date(2999, 12, 31),
            {"end_after_open_end": 5, "hidden_open_version": 5},
        ),
        ([], [], 27, None, {"hidden_open_version": 5}),
        (
            [],
            [("G0001", "x", 1, october_date(1), october_date(27), "N")],
            27,
            FAR_FUTURE,
            {"hidden_open_version": 1},
        ),
    ],
)
def test_data_rules(
    spark, database, tmp_path, extra_source, extra_history, day, open_end, violations
):
    source_df = staging(spark, SECOND_BATCH + extra_source)
    spec = replace(STORES, open_end=open_end)
    table = stored(spark, f"{database}.stores", LOADED_ROWS + extra_history)
    assert to_multiset(
        validate(source_df, table.read(), spec, october_date(day))
    ) == to_multiset(
        (rule, violations.get(rule, 0), rule not in violations, -1)
        for rule in DATA_RULES
    )

    files_before = set(tmp_path.rglob("*"))
    report = load(source_df, table, spec, october_date(day))
    assert (report.return_code, report.rows_inserted, report.rows_updated) == (-1, 0, 0)
    assert all(rule in report.message for rule in violations)
    assert set(tmp_path.rglob("*")) == files_before


def test_valid_load_passes_all_rules(spark):
    report_df = validate(
        staging(spark, SECOND_BATCH),
        history(spark, LOADED_ROWS),
        STORES,
        october_date(26),
    )
    assert to_multiset(report_df) == to_multiset(
        (rule, 0, True, 0) for rule in DATA_RULES
    )


def test_rows_are_not_read_when_schema_is_invalid(spark):
    unreadable_df = spark.range(1).filter(F.raise_error("rows were read").isNull())
    report_df = validate(
        unreadable_df, history(spark, LOADED_ROWS), STORES, october_date(27)
    )
    assert to_multiset(report_df) == to_multiset(
        [("key_not_in_source", 1, False, -1), ("column_mismatch", 4, False, -1)]
    )


def test_call_load_reports_all_validation_issues(spark, database):
    stored(spark, f"{database}.stores")
    report = call_load(
        spark,
        "no.such.table",
        f"{database}.stores",
        list("abcdef"),
        refresh_type=None,
        run_date="26/10/2022",
    )
    rules = [issue.split(":")[0] for issue in report.message.split("; ")]
    assert (report.return_code, rules) == (
        -1,
        ["null_argument", "date_format", "key_count", "unknown_table"],
    )


def test_call_load_reports_write_failure_and_leaves_history_unchanged(spark, database):
    stored(spark, f"{database}.staging", [("A0001", "far too long", 1)], STAGING)
    table = stored(
        spark,
        f"{database}.stores",
        schema=HISTORY_SCHEMA.replace("location string", "location varchar(5)"),
    )
    report = call_load(spark, f"{database}.staging", table.name, ["store_id"])
    assert report.return_code == -1
    assert "execution_error" in report.message
    assert "location exceeds 5 characters" in report.message
    assert spark.table(table.name).isEmpty()
