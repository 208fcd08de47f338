"""Test the load job's results and reports for each type of run against persisted tables."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimledger import (
    FAR_FUTURE,
    Buckets,
    HistorySpec,
    StructureError,
    Table,
    apply_load,
    change_set,
    load,
    load_table,
)
from dimledger.operators.merge import ACTION, upsert
from dimledger.plans.load import load_daily_states, today
from dimledger.sources.literals import create_local_df
from tests import brute_force
from tests.helpers import (
    FIRST_BATCH,
    SECOND_BATCH,
    STAGING,
    STORES,
    to_multiset,
    history,
    october_date,
    staging,
    stored,
)

NULL_END_DATE_SPEC = replace(STORES, open_end=None)


class LoadRun(NamedTuple):
    rows: list
    day: int
    mode: str = "delta"
    spec: HistorySpec = STORES


INITIAL_RUN = LoadRun(FIRST_BATCH, 26)

# Each value is (runs, (rows inserted by the last run, rows updated by the last run, total rows, current rows)).
SCENARIOS = {
    "initial load": ([INITIAL_RUN], (5, 0, 5, 5)),
    "a delta leaves absent keys open": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 27)],
        (3, 2, 8, 6),
    ),
    "a full refresh closes them": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 27, "full")],
        (3, 3, 8, 5),
    ),
    "a rerun does nothing": (
        [INITIAL_RUN, *[LoadRun(SECOND_BATCH, 27, "full")] * 2],
        (0, 0, 8, 5),
    ),
    "a same-day change overwrites": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 26)],
        (1, 2, 6, 6),
    ),
    "a same-day drop leaves an empty version": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 26, "full")],
        (1, 3, 6, 5),
    ),
    "a same-day return revives it": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 26, "full"), INITIAL_RUN],
        (0, 3, 6, 6),
    ),
    "reactivation": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 27, "full"), LoadRun(FIRST_BATCH[4:], 29)],
        (1, 0, 9, 6),
    ),
    "an empty full refresh closes all": (
        [INITIAL_RUN, LoadRun([], 27, " FULL ")],
        (0, 5, 5, 0),
    ),
    "an empty delta does nothing": ([INITIAL_RUN, LoadRun([], 27)], (0, 0, 5, 5)),
    "nothing into nothing": ([LoadRun([], 26, "full")], (0, 0, 0, 0)),
    "a same-day revert": (
        [INITIAL_RUN, LoadRun(SECOND_BATCH, 27), LoadRun(FIRST_BATCH, 27)],
        (0, 2, 8, 6),
    ),
    "a just-closed version is not current": (
        [
            LoadRun(rows, day, spec=NULL_END_DATE_SPEC)
            for rows, day in ((FIRST_BATCH, 26), (SECOND_BATCH, 27), (SECOND_BATCH, 28))
        ],
        (0, 0, 8, 6),
    ),
    "null and far-future ends coexist": (
        [INITIAL_RUN._replace(spec=NULL_END_DATE_SPEC), LoadRun(SECOND_BATCH, 27)],
        (3, 2, 8, 6),
    ),
}

EXPECTED_AFTER_INITIAL_LOAD = [
    (*row, october_date(26), FAR_FUTURE, "Y") for row in FIRST_BATCH
]
EXPECTED_AFTER_FULL_REFRESH = [
    ("A0001", "London", 1000, october_date(26), FAR_FUTURE, "Y"),
    ("B0001", "US", 2000, october_date(26), october_date(26), "N"),
    ("B0001", "US", 2200, october_date(27), FAR_FUTURE, "Y"),
    ("C0001", "Southampton", 2500, october_date(26), october_date(26), "N"),
    ("C0001", None, 2500, october_date(27), FAR_FUTURE, "Y"),
    ("D0001", "Leeds", 1500, october_date(26), FAR_FUTURE, "Y"),
    ("E0001", "London", 3500, october_date(26), october_date(26), "N"),
    ("F0001", "York", 900, october_date(27), FAR_FUTURE, "Y"),
]


@pytest.mark.parametrize(("runs", "expected"), SCENARIOS.values(), ids=SCENARIOS)
def test_load_scenario_row_counts(spark, database, runs, expected):
    table = stored(spark, f"{database}.stores")
    for run in runs:
        report = load(
            staging(spark, run.rows), table, run.spec, october_date(run.day), run.mode
        )
        assert report.accepted, report.message
    end_dates = [row.end_date for row in spark.table(table.name).collect()]
    current_count = sum(end_date in (None, FAR_FUTURE) for end_date in end_dates)
    assert (
        report.rows_inserted,
        report.rows_updated,
        len(end_dates),
        current_count,
    ) == expected


def test_full_refresh_produces_expected_rows(spark):
    result_df = apply_load(
        staging(spark, SECOND_BATCH),
        history(spark, EXPECTED_AFTER_INITIAL_LOAD),
        STORES,
        october_date(27),
        "full",
    )
    assert to_multiset(result_df) == to_multiset(EXPECTED_AFTER_FULL_REFRESH)


def test_change_set_upsert_matches_load(spark):
    history_df = history(spark, EXPECTED_AFTER_INITIAL_LOAD)
    changes_df = change_set(
        staging(spark, SECOND_BATCH), history_df, STORES, october_date(27), "full"
    )
    assert to_multiset(
        upsert(history_df, changes_df, STORES).drop(ACTION)
    ) == to_multiset(EXPECTED_AFTER_FULL_REFRESH)


def test_closing_version_preserves_null_start_date(spark):
    history_df = history(spark, [("B0001", "US", 2000, None, None, None)])
    assert to_multiset(
        apply_load(
            staging(spark, SECOND_BATCH[1:2]), history_df, STORES, october_date(27)
        )
    ) == to_multiset(
        [
            ("B0001", "US", 2000, None, october_date(26), "N"),
            ("B0001", "US", 2200, october_date(27), FAR_FUTURE, "Y"),
        ]
    )


def test_result_conforms_to_target_schema(spark):
    history_df = history(spark, EXPECTED_AFTER_INITIAL_LOAD).select(
        "end_date", "value", "store_id", "start_date", "location"
    )
    source_df = create_local_df(
        spark,
        [row[::-1] for row in SECOND_BATCH],
        "VALUE int, Location string, Store_ID string",
    )
    spec = HistorySpec(["STORE_ID", "store_id"], "START_DATE", "End_Date")
    result_df = apply_load(source_df, history_df, spec, october_date(27), "full")
    assert result_df.dtypes == history_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        history(spark, EXPECTED_AFTER_FULL_REFRESH).select(*history_df.columns)
    )


def test_invalid_arguments_raise(spark):
    source_df = staging(spark, FIRST_BATCH)
    history_df = history(spark, [])
    with pytest.raises(ValueError, match="ful"):
        apply_load(source_df, history_df, STORES, october_date(26), "ful")
    with pytest.raises(StructureError, match="value"):
        apply_load(source_df.drop("value"), history_df, STORES, october_date(26))


@pytest.mark.parametrize(
    ("column_type", "old", "new", "is_change"),
    [
        (
            "struct<a string, b string>",
            {"a": "x", "b": None},
            {"a": None, "b": "x"},
            True,
        ),
        ("struct<a string>", None, {"a": None}, True),
        ("array<string>", None, [], True),
        ("array<double>", [0.0, float("nan")], [-0.0, float("nan")], False),
        ("map<string, int>", [("a", 1), ("b", None)], [("b", None), ("a", 1)], False),
        ("map<string, int>", [("a", 1)], [("a", None)], True),
        (
            "array<map<int, map<int, int>>>",
            [[(1, [(2, 3), (4, 5)])]],
            [[(1, [(4, 5), (2, 3)])]],
            False,
        ),
        ("struct<m map<int, int>>", None, {"m": None}, True),
        ("binary", b"", None, True),
        ("decimal(5, 2)", Decimal("1.50"), Decimal("1.5"), False),
    ],
)
def test_change_detection_is_exact_across_data_types(
    spark, column_type, old, new, is_change
):
    schema = f"`the.key` int, `a ``b` {column_type}"
    history_df = create_local_df(
        spark,
        [(1, old, october_date(1), None)],
        f"{schema}, `valid.from` date, `valid to` date",
    )
    spec = HistorySpec("the.key", "valid.from", "valid to")
    assert (
        apply_load(
            create_local_df(spark, [(1, new)], schema),
            history_df,
            spec,
            october_date(2),
        ).count()
        == 1 + is_change
    )


@pytest.mark.parametrize(
    ("stored_row", "offered_row"),
    [
        ("0.0d AS k, 1 AS v", "-0.0d AS k, 1 AS v"),
        ("double('NaN') AS k, 1 AS v", "double('NaN') AS k, 1 AS v"),
        ("'a' COLLATE UTF8_LCASE AS k, 1 AS v", "'A' AS k, 1 AS v"),
        (
            """1 AS k, parse_json('{"a": 1, "b": 2}') AS v""",
            """1 AS k, parse_json('{"b": 2, "a": 1}') AS v""",
        ),
    ],
)
def test_semantically_equal_rows_produce_no_changes(spark, stored_row, offered_row):
    history_df = spark.sql(
        f"SELECT {stored_row}, DATE '2022-10-01' AS start_date, date(NULL) AS end_date"
    )
    assert change_set(
        spark.sql(f"SELECT {offered_row}"),
        history_df,
        HistorySpec("k"),
        october_date(2),
        "full",
    ).isEmpty()


def test_loads_table_with_composite_key_and_no_attributes(spark, database):
    spec = HistorySpec(list("abcdef"), flag=None)
    schema = ", ".join(f"{name} int" for name in "abcdef")
    table = stored(
        spark, f"{database}.links", schema=f"{schema}, start_date date, end_date date"
    )
    unchanged_key, deleted_key, new_key = ((0, 0, 0, 0, 0, i) for i in range(3))
    load(
        create_local_df(spark, [unchanged_key, deleted_key], schema),
        table,
        spec,
        october_date(1),
    )
    load(
        create_local_df(spark, [unchanged_key, new_key], schema),
        table,
        spec,
        october_date(5),
        "full",
    )
    assert to_multiset(table) == to_multiset(
        [
            (*unchanged_key, october_date(1), FAR_FUTURE),
            (*deleted_key, october_date(1), october_date(4)),
            (*new_key, october_date(5), FAR_FUTURE),
        ]
    )


def test_load_table_defaults_run_date_to_today(spark, database):
    stored(spark, f"{database}.staging", FIRST_BATCH, STAGING)
    table = stored(spark, f"{database}.stores")
    min_run_date = today(spark)
    report = load_table(spark, f"{database}.STAGING", f"{database}.Stores", STORES)
    assert min_run_date <= report.run_date <= today(spark)
    assert {row.start_date for row in table.read().collect()} == {report.run_date}


def test_settled_versions_are_not_rewritten(spark, database):
    table = stored(spark, f"{database}.stores", EXPECTED_AFTER_INITIAL_LOAD)
    load(staging(spark, SECOND_BATCH), table, STORES, october_date(27), "full")
    settled_folders = {
        folder for folder in table.latest().folders if folder.endswith("settled")
    }
    folders_before = set(table.latest().folders)
    load(staging(spark, FIRST_BATCH), table, STORES, october_date(28), "full")
    assert settled_folders
    assert folders_before & set(table.latest().folders) == settled_folders


@pytest.mark.parametrize(
    ("rows", "mode"),
    [(SECOND_BATCH, "full"), ([], "delta")],
    ids=["rerun", "empty delta"],
)
def test_noop_load_skips_write(spark, database, monkeypatch, rows, mode):
    table = stored(spark, f"{database}.stores", EXPECTED_AFTER_INITIAL_LOAD)
    load(staging(spark, SECOND_BATCH), table, STORES, october_date(27), "full")
    monkeypatch.delattr(Table, "write")
    assert load(staging(spark, rows), table, STORES, october_date(27), mode).accepted


@pytest.fixture
def established(spark, database):
    """Return a history table of 2,000 stores, loaded twice so it has both settled and live folders."""
    table = stored(spark, f"{database}.stores")
    for day in (1, 2):
        load(
            staging(spark, [(f"S{i}", "York", day) for i in range(2000)]),
            table,
            STORES,
            october_date(day),
        )
    return table


def test_single_row_delta_reads_and_rewrites_one_live_shard(
    spark, established, opened_folders
):
    folders_before = set(established.latest().folders)
    report = load(
        staging(spark, [("S7", "Leeds", 2)]), established, STORES, october_date(3)
    )
    (replaced_folder,) = folders_before - set(established.latest().folders)
    assert (report.rows_inserted, report.rows_updated) == (1, 1)
    assert replaced_folder.endswith("of4") and opened_folders == {replaced_folder}
    assert established.read().count() == 4001
    assert load(
        staging(spark, [("S7", "Leeds", 2), ("S8", "York", 2)]),
        established,
        STORES,
        october_date(4),
    ).accepted
    assert established.read().count() == 4001


def test_pruned_folders_are_revalidated_when_needed(spark, established):
    def get_rejection_message(spec=STORES, day=3):
        return load(
            staging(spark, [("S7", "Leeds", 2)]), established, spec, october_date(day)
        ).message

    assert "start_after_run_date: 2000" in get_rejection_message(day=1)
    assert "hidden_open_version: 2000" in get_rejection_message(NULL_END_DATE_SPEC)
    assert "target_duplicate_current: 1 " in get_rejection_message(
        replace(STORES, keys=["location"])
    )
    established.append(
        history(
            spark, [(f"S{i}", "Hull", 1, october_date(1), None, "Y") for i in range(50)]
        )
    )
    assert "target_duplicate_current: 50" in get_rejection_message()


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_timestamp_audit_columns_are_compared_as_dates(spark, database, kind):
    table = stored(
        spark,
        f"{database}.stores",
        schema=f"{STAGING}, start_date {kind}, end_date {kind}",
    )
    start_ts = "2022-10-26 06:30:00"
    open_end_ts = "9999-12-31 23:59:59"
    versions = [(store_id, "York", 1, start_ts, open_end_ts) for store_id in "AB"]
    table.append(
        create_local_df(
            spark, versions, f"{STAGING}, start_date string, end_date string"
        )
    )
    runs = [(2, 26), (3, 26), (4, 25)]
    reports = [
        load(staging(spark, [("A", "York", value)]), table, STORES, october_date(day))
        for value, day in runs
    ]
    assert [report.return_code for report in reports] == [0, 0, -1]
    assert to_multiset(
        table.read().selectExpr(
            "store_id", "value", "string(start_date)", "string(end_date)"
        )
    ) == to_multiset(
        [
            ("A", 1, start_ts, str(datetime(2022, 10, 25))),
            ("A", 3, str(datetime(2022, 10, 26)), str(datetime(9999, 12, 31))),
            ("B", 1, start_ts, open_end_ts),
        ]
    )


@pytest.mark.parametrize(
    ("wide", "narrow", "fitting", "unfit"),
    [
        ("bigint", "int", -(2**31), 2**31),
        ("decimal(6,3)", "decimal(4,2)", Decimal("1.250"), Decimal("1.255")),
    ],
)
def test_narrowing_cast_must_be_lossless(spark, database, wide, narrow, fitting, unfit):
    table = stored(
        spark,
        f"{database}.rates",
        schema=f"k int, rate {narrow}, start_date date, end_date date",
    )
    valid_df, invalid_df = (
        create_local_df(spark, [(1, rate), (2, None)], f"k int, rate {wide}")
        for rate in (fitting, unfit)
    )
    assert load(valid_df, table, HistorySpec("k"), october_date(1)).rows_inserted == 2
    assert (
        load(invalid_df, table, HistorySpec("k"), october_date(2)).message
        == "column_range: 1 values do not fit rate"
    )
    assert to_multiset(table.read().select("rate")) == to_multiset(
        [(fitting,), (None,)]
    )
    with pytest.raises(Exception, match="does not fit rate"):
        apply_load(
            invalid_df, table.read(), HistorySpec("k"), october_date(2)
        ).collect()


def as_dicts(rows) -> list[dict]:
    return [dict(zip(("store_id", "location", "value"), row)) for row in rows]


@pytest.mark.parametrize(
    ("spec", "buckets"),
    [(STORES, None), (NULL_END_DATE_SPEC, None), (STORES, Buckets(STORES.keys, 3))],
    ids=["far future", "null end", "buckets"],
)
def test_random_load_sequence_matches_brute_force(spark, database, spec, buckets):
    rng = random.Random(7)
    table, expected = stored(spark, f"{database}.stores", buckets=buckets), []
    sizes_and_days = [
        (150, 1),
        (150, 1),
        (4, 1),
        (150, 3),
        (4, 2),
        (4, 3),
        (150, 3),
        (4, 4),
        (0, 6),
        (150, 5),
        (4, 6),
    ]
    for size, day in sizes_and_days:
        keys = rng.sample(range(200), size)
        rows = [
            (f"S{key}", rng.choice([None, "York"]), rng.choice([None, 1]))
            for key in keys
        ]
        is_full_refresh = size != 4
        report = load(
            staging(spark, rows),
            table,
            spec,
            october_date(day),
            "full" if is_full_refresh else "delta",
        )
        expected, *expected_report = brute_force.load(
            as_dicts(rows), expected, spec, october_date(day), is_full_refresh
        )
        assert [
            report.return_code,
            report.rows_inserted,
            report.rows_updated,
        ] == expected_report
        assert to_multiset(table) == to_multiset(row.values() for row in expected)


batches = st.dictionaries(
    st.sampled_from("ABCD"),
    st.tuples(st.sampled_from([None, "", "x"]), st.none() | st.just(1)),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(batches, st.integers(0, 2), st.booleans()), min_size=2, max_size=6
    )
)
def test_load_preserves_scd2_invariants(spark, runs):
    expected, run_date = [], october_date(1)
    for batch, day_offset, is_full_refresh in runs:
        prior_history, run_date = expected, run_date + timedelta(days=day_offset)
        source_rows = [(key, *attributes) for key, attributes in batch.items()]
        expected = brute_force.load(
            as_dicts(source_rows), prior_history, STORES, run_date, is_full_refresh
        ).rows
    prior_history = history(spark, [tuple(row.values()) for row in prior_history])
    actual = apply_load(
        staging(spark, source_rows),
        prior_history,
        STORES,
        run_date,
        "full" if is_full_refresh else "delta",
    ).collect()

    current_rows = [row[:3] for row in actual if row.end_date == FAR_FUTURE]
    intervals = sorted(
        (row.store_id, row.start_date, row.end_date)
        for row in actual
        if row.start_date <= row.end_date
    )
    assert to_multiset(actual) == to_multiset(row.values() for row in expected)
    assert len({(row.store_id, row.start_date) for row in actual}) == len(actual)
    assert all(
        left[0] != right[0] or left[2] < right[1]
        for left, right in zip(intervals, intervals[1:])
    )
    assert (
        to_multiset(current_rows) == to_multiset(source_rows)
        if is_full_refresh
        else to_multiset(current_rows) >= to_multiset(source_rows)
    )


@pytest.mark.parametrize("buckets", [None, Buckets(STORES.keys, 3)])
def test_load_daily_states_matches_sequential_daily_loads(spark, database, buckets):
    rng = random.Random(3)

    def generate_batch():
        return [
            (f"S{key}", "York", rng.choice([None, 1]))
            for key in rng.sample(range(120), 70)
        ]

    expected = []
    for day in (1, 3, 3):
        expected = brute_force.load(
            as_dicts(generate_batch()), expected, STORES, october_date(day), full=True
        ).rows
    table = stored(
        spark,
        f"{database}.stores",
        [tuple(row.values()) for row in expected],
        buckets=buckets,
    )

    daily_batches = {october_date(day): generate_batch() for day in (2, 3, 4, 5, 9)}
    for day, rows in daily_batches.items():
        expected = brute_force.load(
            as_dicts(rows), expected, STORES, day, full=False
        ).rows
    states_df = create_local_df(
        spark,
        [(*row, day) for day in daily_batches for row in daily_batches[day]],
        f"{STAGING}, start_date date",
    )
    assert load_daily_states(states_df, table, STORES).accepted
    assert to_multiset(table) == to_multiset(row.values() for row in expected)

    rerun_report = load_daily_states(states_df, table, STORES)
    assert (
        rerun_report.return_code,
        rerun_report.rows_inserted,
        rerun_report.rows_updated,
    ) == (0, 0, 0)


@pytest.mark.parametrize(
    "extra",
    [
        ("A", None, 2, october_date(1)),
        (None, None, 1, october_date(2)),
        ("B", None, 1, None),
    ],
)
def test_load_daily_states_requires_unique_non_null_key_and_date(
    spark, database, extra
):
    table = stored(spark, f"{database}.stores")
    states_df = create_local_df(
        spark, [("A", None, 1, october_date(1)), extra], f"{STAGING}, start_date date"
    )
    assert "source_key: 1 states" in load_daily_states(states_df, table, STORES).message
    assert (
        "column_mismatch"
        in load_daily_states(states_df.drop("value"), table, STORES).message
    )
    assert table.read().isEmpty()
