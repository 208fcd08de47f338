"""Test operators on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from dimledger import FAR_FUTURE, change_set
from dimledger.operators import backfill, changes, screening, timeline, validation
from dimledger.operators.structure import validate_load_calls
from dimledger.sources.literals import create_local_df
from tests.helpers import STAGING, STORES, to_multiset, history, october_date, staging

UNCHANGED_VERSION = ("same", "York", None, october_date(1), None, "N")
CHANGED_VERSION = ("moved", "York", 1, None, FAR_FUTURE, "Y")
SAME_DAY_VERSION = ("today", "York", 1, october_date(26), FAR_FUTURE, "Y")
ABSENT_KEY_VERSION = ("gone", "York", 1, october_date(2), FAR_FUTURE, "Y")
CLOSED_VERSION = ("back", "York", 1, october_date(1), october_date(9), "Y")
SOURCE_ROWS = [
    ("same", "York", None),
    ("moved", "york", 1),
    ("today", None, None),
    ("back", "York", 1),
    ("new", "", 0),
]


@pytest.fixture
def sides(spark):
    return (
        staging(spark, SOURCE_ROWS),
        history(
            spark,
            [
                UNCHANGED_VERSION,
                CHANGED_VERSION,
                SAME_DAY_VERSION,
                ABSENT_KEY_VERSION,
                CLOSED_VERSION,
            ],
        ),
        STORES,
    )


def test_detects_new_and_reactivated_keys(sides):
    expected = [
        ("back", "York", 1, "reactivated", october_date(9)),
        ("new", "", 0, "new", None),
    ]
    assert to_multiset(changes.new_rows(*sides)) == to_multiset(expected)


def test_detects_changed_rows_and_columns(sides):
    assert to_multiset(changes.find_changed_rows(*sides)) == to_multiset(
        SOURCE_ROWS[1:3]
    )
    assert to_multiset(changes.find_changed_columns(*sides)) == to_multiset(
        [
            ("moved", None, "location"),
            ("today", october_date(26), "location"),
            ("today", october_date(26), "value"),
        ]
    )


def test_superseded_rows_exclude_same_day_versions_and_missing_rows_exclude_closed(
    sides,
):
    assert to_multiset(
        changes.find_superseded_rows(*sides, october_date(26))
    ) == to_multiset([CHANGED_VERSION])
    assert to_multiset(
        changes.find_missing_rows(sides[0].filter("store_id != 'back'"), *sides[1:])
    ) == to_multiset([ABSENT_KEY_VERSION])


def test_preview_is_ordered_by_key_and_start_date(sides):
    preview_df = changes.preview_changes(
        change_set(*sides, october_date(26)), STORES, size=3
    )
    assert to_multiset(
        preview_df.select("row_no", "store_id", "start_date", "end_date")
    ) == to_multiset(
        [
            (1, "back", october_date(26), FAR_FUTURE),
            (2, "moved", None, october_date(25)),
            (3, "moved", october_date(26), FAR_FUTURE),
        ]
    )


def test_detects_duplicate_keys_in_source_and_history(spark):
    source_df = staging(
        spark,
        [
            ("A", "x", 1),
            ("A", "x", 1),
            ("A", None, 1),
            ("a", "x", 1),
            *[(None, "x", 1)] * 2,
        ],
    )
    assert to_multiset(
        screening.find_duplicate_keys(source_df, STORES.keys)
    ) == to_multiset([("A", 3, 2), (None, 2, 1)])
    history_df = history(
        spark,
        [
            UNCHANGED_VERSION,
            ("same", "x", 1, october_date(5), FAR_FUTURE, "N"),
            CLOSED_VERSION,
            ("back", *ABSENT_KEY_VERSION[1:]),
        ],
    )
    assert to_multiset(
        validation.duplicate_current_keys(history_df, STORES)
    ) == to_multiset([("same", 2, october_date(1), october_date(5))])


def test_validates_run_dates_and_open_end_dates(spark, sides):
    runs_df = create_local_df(
        spark, [(october_date(day),) for day in (1, 25, 26)], "run_date date"
    )
    assert to_multiset(validation.check_run_dates(*sides[1:], runs_df)) == to_multiset(
        (october_date(day), october_date(26), later_count, later_count == 0)
        for day, later_count in ((1, 2), (25, 1), (26, 0))
    )
    earlier_open_end = date(2999, 12, 31)
    assert to_multiset(
        validation.check_open_ends(
            *sides[1:], [None, earlier_open_end, FAR_FUTURE], october_date(26)
        )
    ) == to_multiset(
        [
            (None, FAR_FUTURE, True, 1, 3),
            (earlier_open_end, FAR_FUTURE, False, 1, 3),
            (FAR_FUTURE, FAR_FUTURE, True, 4, 0),
        ]
    )


def test_validate_load_calls_reports_violations(spark):
    string_columns_ddl = ", ".join(
        f"{name} string"
        for name in ("source_table", "start_column", "end_column", "flag_column")
    )
    calls = [
        (1, "SRC", "From", "to", "absent", "tgt", ["K", "k"]),
        (2, "src ", None, None, None, "tgt", None),
        (3, "src", "from", None, None, "tgt", ["to", "x"]),
        (4, "src", "from", "to", None, "tgt", []),
    ]
    calls = create_local_df(
        spark,
        calls,
        f"id int, {string_columns_ddl}, target_table string, key_columns array<string>",
    )
    violations_df = validate_load_calls(
        calls, {"src": ["k", "v"], "tgt": ["v", "k", "from", "to"]}, max_keys=5
    )
    assert to_multiset(
        violations_df.select("id", "rule", "column_names")
    ) == to_multiset(
        [
            (2, "unknown_table", None),
            (3, "end_column", None),
            (3, "key_not_in_source", "to,x"),
            (3, "key_not_in_target", "x"),
            (3, "column_mismatch", "to"),
            (4, "key_count", None),
        ]
    )


def test_profiles_candidate_keys(spark):
    df = create_local_df(
        spark,
        [(1, "x", 1), (1, "x", 2), (1, None, 3), (2, None, 3)],
        "a int, b string, c int",
    )
    assert to_multiset(screening.profile_keys(df, ["a", "b", "c"])) == to_multiset(
        [
            ("a", 2, 1, 3, False),
            ("b", 2, 2, 2, False),
            ("c", 3, 1, 2, False),
            ("a,b", 3, 1, 2, False),
            ("a,c", 4, 0, 1, True),
            ("b,c", 3, 1, 2, False),
            ("a,b,c", 4, 0, 1, True),
        ]
    )


def test_backfills_history_from_states_and_snapshots(spark):
    state_rows = [
        ("A", "York", 1, october_date(1)),
        ("A", "York", 1, october_date(3)),
        ("A", "York", 2, october_date(9)),
    ]
    states_df = create_local_df(spark, state_rows, f"{STAGING}, start_date date")
    current_version = ("A", "York", 2, october_date(9), FAR_FUTURE, "Y")
    assert to_multiset(backfill.history_from_states(states_df, STORES)) == to_multiset(
        [(*state_rows[0], october_date(8), "N"), current_version]
    )

    runs_df = create_local_df(
        spark,
        [(day, october_date(day)) for day in (1, 3, 5, 9)],
        "run int, run_date date",
    )
    snapshots_df = states_df.selectExpr(
        "* except (start_date)", "day(start_date) AS run"
    )
    history_df = backfill.history_from_snapshots(
        snapshots_df, runs_df, STORES, "run", ["value"]
    )
    assert to_multiset(history_df) == to_multiset(
        [(*state_rows[0], october_date(4), "N"), current_version]
    )


def test_month_end_snapshots_and_yearly_time_weighted_means(spark):
    base_version = ("A", "York", 10, None, None, "Y")
    overlapping_version = ("A", "York", 40, date(2022, 9, 30), october_date(1), "N")
    history_df = history(
        spark,
        [
            base_version,
            overlapping_version,
            ("A", "York", None, october_date(31), october_date(31), "N"),
        ],
    )
    snapshots_df = timeline.month_end_snapshots(
        history_df, STORES, ["value"], date(2022, 8, 31), date(2022, 11, 29)
    )
    assert to_multiset(snapshots_df) == to_multiset(
        [
            (date(2022, 8, 31), "A", 10),
            (date(2022, 9, 30), "A", 40),
            (october_date(31), "A", None),
        ]
    )
    means_df = timeline.time_weighted_by_year(
        history_df, STORES, "value", october_date(1), october_date(31)
    )
    assert to_multiset(means_df) == to_multiset([("A", 2022, 31, 30, 11.0, 10, 40)])


def test_valid_spans_resolves_deeply_nested_versions(spark):
    depth, midpoint = 16_000, date(2000, 1, 1)
    nested_versions = [
        (
            "A",
            None,
            n,
            midpoint - timedelta(days=n),
            midpoint + timedelta(days=n + 1),
            "N",
        )
        for n in range(depth)
    ]
    spans_df = timeline.valid_spans(history(spark, nested_versions), STORES, ["value"])
    days_df = spans_df.selectExpr(
        "value", f"explode(sequence({timeline.FROM_DAY}, {timeline.TO_DAY}))"
    )
    midpoint_epoch_day = (midpoint - date(1970, 1, 1)).days
    assert to_multiset(days_df) == to_multiset(
        (n, midpoint_epoch_day + offset) for n in range(depth) for offset in (-n, n + 1)
    )
