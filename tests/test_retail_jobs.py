"""Test each retail job against its reference SQL on sample and edge-case tables."""

import inspect
import json
import re
from collections import Counter
from datetime import date
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from dimledger import HistorySpec
from dimledger.plans.load import today
from dimledger.retail import loads, staging, staging_sql, streams, streams_sql, upkeep
from dimledger.retail.model import CALLABLE_TABLES, Workspace
from dimledger.retail.model_sql import build_load_ctes
from tests import brute_force
from tests.helpers import to_multiset, connect_duckdb
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


def find_jobs_with_sql(*modules: str) -> list:
    params = []
    for module in modules:
        statements = vars(import_module(f"dimledger.retail.{module}_sql"))
        for name, job in inspect.getmembers(
            import_module(f"dimledger.retail.{module}"), inspect.isfunction
        ):
            if name.upper() in statements and not name.startswith("_"):
                params.append(
                    pytest.param(job, statements[name.upper()], id=f"{module}.{name}")
                )
    return params


ALL_JOBS = find_jobs_with_sql(
    "staging", "loads", "dry_runs", "checks", "upkeep", "reports", "planning", "streams"
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def odd_dir(sample_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        sample_dir,
        EdgeCaseTableGenerator(seed=1, loadable=True).build(),
    )


@pytest.fixture(scope="module")
def damaged_dir(sample_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        sample_dir,
        EdgeCaseTableGenerator(seed=2, loadable=False).build(),
    )


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), sample_dir, {})


def assert_job_matches_sql(spark, job, sql, data_dir):
    def to_normalized_multiset(table) -> Counter:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = job(spark, str(data_dir)).toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_normalized_multiset(actual) == to_normalized_multiset(expected)


@pytest.mark.parametrize(("job", "sql"), ALL_JOBS)
def test_job_matches_sql_on_sample_tables(spark, job, sql, sample_dir):
    assert_job_matches_sql(spark, job, sql, sample_dir)


@pytest.mark.parametrize(("job", "sql"), ALL_JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, job, sql, odd_dir):
    assert_job_matches_sql(spark, job, sql, odd_dir)


@pytest.mark.parametrize(
    ("job", "sql"), find_jobs_with_sql("dry_runs", "upkeep", "reports", "planning")
)
def test_job_matches_sql_with_multiple_current_versions(spark, job, sql, damaged_dir):
    assert_job_matches_sql(spark, job, sql, damaged_dir)


@pytest.mark.parametrize(
    ("job", "sql"), find_jobs_with_sql("staging", "checks", "streams")
)
def test_job_matches_sql_on_empty_tables(spark, job, sql, empty_dir):
    assert_job_matches_sql(spark, job, sql, empty_dir)


@pytest.fixture
def run_job(spark, odd_dir, monkeypatch):
    """Provide a function that runs a job on the edge-case tables and returns its workspace."""
    workspaces, original_init = [], Workspace.__init__
    monkeypatch.setattr(
        Workspace,
        "__init__",
        lambda workspace, *args: workspaces.append(workspace)
        or original_init(workspace, *args),
    )
    return lambda job: job(spark, str(odd_dir)) and workspaces[-1]


def read_reports(workspace: Workspace) -> list[dict]:
    reports_dir = workspace.folder / "reports"
    return [
        json.loads(reports_dir.read_text(name)) for name in reports_dir.names("*.json")
    ]


def test_load_report_records_insert_and_update_counts(run_job, odd_dir):
    (report,) = read_reports(run_job(loads.delta_load))
    ctes = build_load_ctes("result", "store_delta", "store_history")
    (expected_counts,) = (
        connect_duckdb(odd_dir)
        .sql(f"WITH {ctes} SELECT * FROM result_counts")
        .fetchall()
    )
    assert (report["return_code"], report["run_date"], report["source_rows"]) == (
        0,
        "2022-10-26",
        60,
    )
    assert (report["rows_inserted"], report["rows_updated"]) == expected_counts


def test_load_report_records_rejection_reason(run_job):
    accepted, rejected = read_reports(run_job(loads.open_end_switch))
    assert (accepted["return_code"], rejected["return_code"]) == (0, -1)
    assert rejected["message"].startswith("hidden_open_version")


def test_late_arrivals_report_counts_rows_per_route(run_job, odd_dir):
    expected_counts = connect_duckdb(odd_dir).sql(
        f"SELECT route, count(*) FROM ({streams_sql.LATE_ARRIVALS}) GROUP BY 1"
    )
    assert read_reports(run_job(streams.late_arrivals)) == [
        dict(expected_counts.fetchall())
    ]


@pytest.mark.parametrize("job", [staging.stage_csv_to_staging, streams.stage_ingest])
def test_invalid_lines_are_quarantined(spark, run_job, odd_dir, job):
    invalid_lines_sql = f"WITH {staging_sql.PARSED_LINES_CTES} SELECT file_name, reason FROM parsed WHERE reason IS NOT NULL"
    quarantine_df = spark.table(run_job(job).name("rejected_lines"))
    assert to_multiset(quarantine_df.select("file_name", "reason")) == to_multiset(
        connect_duckdb(odd_dir).sql(invalid_lines_sql).fetchall()
    )


def test_ambiguous_versions_are_quarantined(spark, run_job, odd_dir):
    ambiguous_sql = """
        SELECT * FROM (SELECT DISTINCT * FROM legacy_history)
        QUALIFY store_id IS NULL OR count(*) OVER (PARTITION BY store_id, start_date) > 1"""
    quarantine_df = spark.table(run_job(upkeep.merge_upsert).name("rejected_versions"))
    assert to_multiset(quarantine_df.drop("copies", "verdict")) == to_multiset(
        connect_duckdb(odd_dir).sql(ambiguous_sql).fetchall()
    )


def compute_expected_load_counts(
    request: dict, tables: dict, default_run_date: date
) -> tuple[int, int, int]:
    rejected_result = (-1, 0, 0)
    dates = {
        "run_date": request.pop("run_date") or str(default_run_date),
        "open_end": request.pop("open_end"),
    }
    if None in request.values() or None in request["key_columns"]:
        return rejected_result
    if not all(
        date_str is None or re.fullmatch(r"\d{4}-\d\d-\d\d", date_str)
        for date_str in dates.values()
    ):
        return rejected_result
    try:
        run_date, open_end = (
            date_str and date.fromisoformat(date_str) for date_str in dates.values()
        )
        source = tables[request["source_table"].lower()]
        target = tables[request["target_table"].lower()]
    except (ValueError, KeyError):
        return rejected_result

    keys = {key.lower() for key in request["key_columns"]}
    start_col, end_col, flag_col = (
        request[f"{role}_column"].lower() for role in ("start", "end", "flag")
    )
    source_cols = set(source.column_names)
    target_cols = set(target.column_names)
    if not (
        1 <= len(keys) <= 5
        and keys <= source_cols == target_cols - {start_col, end_col, flag_col}
        and {start_col, end_col} <= target_cols
    ):
        return rejected_result
    spec = HistorySpec(sorted(keys), start_col, end_col, None, open_end)
    is_full_refresh = request["refresh_type"].strip().lower() == "full"
    return brute_force.load(
        source.to_pylist(), target.to_pylist(), spec, run_date, is_full_refresh
    )[1:]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_procedure_calls_match_brute_force_load(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    tables = {
        name: pq.read_table(data_dir / f"{name}.parquet") for name in CALLABLE_TABLES
    }
    expected = [
        (call["request_id"], *compute_expected_load_counts(call, tables, today(spark)))
        for call in pq.read_table(data_dir / "load_requests.parquet").to_pylist()
    ]
    assert {result[1] for result in expected} == {0, -1}
    assert to_multiset(loads.procedure_calls(spark, str(data_dir))) == to_multiset(
        expected
    )
