"""Test the structure of physical plans, which determines whether a job scales."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest

from dimledger import Buckets, Table, apply_load, load
from dimledger.retail import checks, dry_runs, planning, reports
from dimledger.retail.model import (
    NEXT_RUN_DATE,
    PRICES,
    RUN_DATE,
    STORES,
    Workspace,
    read,
)
from tests.helpers import to_multiset


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("mode", ["delta", "full"])
def test_merge_uses_one_shuffle(large, data_dir, mode):
    source_df = read(large, data_dir, "store_snapshot")
    history_df = read(large, data_dir, "store_history")
    assert (
        get_plan_operators(
            apply_load(source_df, history_df, STORES, RUN_DATE, mode)
        ).count("Exchange")
        == 1
    )


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames written to tables during the test."""
    written_dfs, original_write = [], Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df, *args: written_dfs.append(df)
        or original_write(table, df, *args),
    )
    return written_dfs


@pytest.mark.parametrize(("byte_limit", "broadcasts"), [(10_000, True), (100, False)])
def test_delta_is_broadcast_only_within_size_limit(
    large, data_dir, monkeypatch, writes, byte_limit, broadcasts
):
    monkeypatch.setattr("dimledger.plans.load.BROADCAST_KEY_BYTES", byte_limit)
    workspace = Workspace(large, data_dir)
    delta_df = workspace.read("store_delta").orderBy("store_id").limit(3)
    assert load(delta_df, workspace.copy_of("store_history"), STORES, RUN_DATE).accepted
    assert ("BroadcastExchange" in get_plan_operators(writes[0])) == broadcasts


def test_bucketed_merge_avoids_history_shuffle_and_limits_file_count(
    large, data_dir, writes
):
    workspace = Workspace(large, data_dir)
    snapshot_df = workspace.read("price_snapshot")
    unbucketed = workspace.copy_of("price_history")
    bucketed = Table.clone(
        large,
        workspace.name("bucketed"),
        workspace.attach("price_history"),
        Buckets(PRICES.keys, 4),
    )
    for table in (unbucketed, bucketed):
        load(snapshot_df.where("on_promo"), table, PRICES, RUN_DATE, "full")
        load(snapshot_df, table, PRICES, NEXT_RUN_DATE, "full")

    assert get_plan_operators(writes[-1]).count("Exchange") == 1
    assert "REPARTITION_BY_NUM" in get_query_plan(writes[-1])
    assert (
        0 < len([file for file in bucketed.read().inputFiles() if "=live" in file]) <= 4
    )
    assert to_multiset(
        large.table(bucketed.name).drop("tags", "tax_rate")
    ) == to_multiset(unbucketed.read().drop("tags", "tax_rate"))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (dry_runs.current_rows, 0),
        (dry_runs.row_fingerprint, 0),
        (dry_runs.change_set, 1),
        (dry_runs.open_versions, 1),
        (dry_runs.close_versions, 1),
        (checks.history_gaps, 1),
        (reports.history_as_of, 1),
        (reports.history_diff, 1),
        (reports.history_change_log, 1),
        (reports.history_version_keys, 1),
        (reports.time_weighted_value, 1),
        (reports.month_end_location_totals, 2),
        (checks.history_overlaps, 2),
        (checks.validation_report, 2),
    ],
)
def test_number_of_shuffles(large, data_dir, job, shuffles):
    assert get_plan_operators(job(large, data_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job", [reports.receipts_version_lookup, reports.receipts_restatement]
)
def test_full_receipt_rows_are_shuffled_once(large, data_dir, job):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*",
        get_query_plan(job(large, data_dir)),
        re.MULTILINE,
    )
    assert sum("amount" in columns for columns in shuffle_inputs) == 1


def test_predicate_pushdown_and_column_pruning(large, data_dir):
    assert "PushedFilters: [Or(IsNull(end_date)," in get_query_plan(
        dry_runs.current_rows(large, data_dir)
    )
    assert "LessThanOrEqual(start_date,2021-12-31)" in get_query_plan(
        reports.history_as_of(large, data_dir)
    )
    assert set(
        re.findall(
            r"ReadSchema: (.*)",
            get_query_plan(checks.validation_report(large, data_dir)),
        )
    ) == {
        "struct<store_id:string>",
        "struct<store_id:string,start_date:date,end_date:date>",
    }


READ_ONLY_JOBS = [
    job
    for module in (checks, dry_runs, planning, reports)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_unbounded_broadcast(large, data_dir, job):
    operators = get_plan_operators(job(large, data_dir))
    assert not [
        name
        for name in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", name)
    ]
    assert "BroadcastExchange" not in operators or "TakeOrderedAndProject" in operators
