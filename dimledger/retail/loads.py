"""SCD Type 2 load jobs for the store and price history tables."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import format_date_columns
from dimledger.functions.schemas import replace_char_varchar_with_string
from dimledger.operators.feed import get_latest_states
from dimledger.plans import backlog
from dimledger.plans.load import RunReport, load, stage_load
from dimledger.plans.procedure import call_load
from dimledger.plans.upkeep import (
    add_column,
    add_tracked_column,
    migrate_open_end,
    save_rows,
)
from dimledger.retail.model import (
    CALLABLE_TABLES,
    FEED,
    NEXT_RUN_DATE,
    PRICES,
    RUN_DATE,
    STAGING_SCHEMA,
    STORES,
    Workspace,
)
from dimledger.retail.staging import load_from_stage
from dimledger.sources.literals import create_local_df
from dimledger.sources.tables import ConflictError, Table
from dimledger.spec import FAR_FUTURE, Mode

_PRICE_COLUMNS = (
    *PRICES.keys,
    "price",
    "on_promo",
    "facings",
    "shelf_text",
    "remark",
    *PRICES.audit,
)
_CHANGE_COLUMNS = "rows_inserted bigint, rows_updated bigint"
_SIZE_COLUMNS = "history_rows bigint, current_rows bigint"
_PARALLEL_CALLS = 4


def _read_store_history(history: Table) -> DataFrame:
    return format_date_columns(history.read())


def _read_price_history(history: Table) -> DataFrame:
    return format_date_columns(history.read().select(*_PRICE_COLUMNS))


def _count_history_rows(history: Table) -> Row:
    return history.read().agg(F.count("*"), F.count_if(STORES.is_current())).first()


def delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily delta into the store history (the main job). Stores not in the delta are unchanged."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    workspace.load(
        workspace.attach("store_delta"), history, STORES, RUN_DATE, Mode.DELTA
    )
    return _read_store_history(history)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily snapshot into the store history, closing the current versions of missing stores."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    workspace.load(
        workspace.attach("store_snapshot"), history, STORES, RUN_DATE, Mode.FULL
    )
    return _read_store_history(history)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging table and an empty history table for a new dimension, then run the initial load."""
    workspace = Workspace(spark, data_dir)
    staging = save_rows(
        workspace.read("store_snapshot"), workspace.name("staging_stores")
    )
    history = workspace.create("stores", STORES.history_schema(staging.latest().schema))
    workspace.load(staging.name, history, STORES, RUN_DATE, Mode.DELTA)
    return _read_store_history(history)


def empty_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire the dimension with a full refresh from an empty staging table, closing every current version."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.create("staging_stores", STAGING_SCHEMA)
    history = workspace.copy_of("store_history")
    workspace.load(staging.name, history, STORES, RUN_DATE, Mode.FULL)
    return _read_store_history(history)


def same_day_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a full refresh with a delta load on the same run date, overwriting that day's versions."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    workspace.load(
        workspace.attach("store_snapshot"), history, STORES, RUN_DATE, Mode.FULL
    )
    workspace.load(
        workspace.attach("store_delta"), history, STORES, RUN_DATE, Mode.DELTA
    )
    return _read_store_history(history)


def csv_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest staged files, quarantine bad rows, deduplicate by store, validate and merge."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.create("staging_stores", STAGING_SCHEMA)
    history = workspace.copy_of("store_history")
    load_from_stage(workspace, staging, one_row_per_store=True)
    workspace.load(staging.name, history, STORES, RUN_DATE, Mode.DELTA)
    return _read_store_history(history)


def bootstrap_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a history table from CSV files with null (unbounded) start dates, then load the daily delta."""
    workspace = Workspace(spark, data_dir)
    history = workspace.create(
        "stores",
        STORES.history_schema(replace_char_varchar_with_string(STAGING_SCHEMA)),
    )
    load_from_stage(workspace, history, one_row_per_store=True)
    workspace.load(
        workspace.attach("store_delta"), history, STORES, RUN_DATE, Mode.DELTA
    )
    return _read_store_history(history)


def feed_to_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each store's latest state from the change feed, using the last received date as the run date."""
    workspace = Workspace(spark, data_dir)
    feed_df = workspace.read("store_feed")
    history = workspace.copy_of("store_history")
    staging = save_rows(
        get_latest_states(feed_df, FEED).select(*STAGING_SCHEMA.names),
        workspace.name("staging_stores"),
    )
    (last_received_date,) = feed_df.agg(F.to_date(F.max(FEED.received_at))).first()
    if last_received_date is not None:
        workspace.load(staging.name, history, STORES, last_received_date, Mode.DELTA)
    return _read_store_history(history)


def composite_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh prices, which have a five-column key, nested and reordered columns, null open ends and no flag."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("price_history")
    workspace.load(
        workspace.attach("price_snapshot"), history, PRICES, RUN_DATE, Mode.FULL
    )
    return _read_price_history(history)


def open_end_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices with 9999-12-31 as the open end date, then attempt a load that reverts to null.

    The second load is rejected because it would not recognize the new versions as current.
    """
    workspace = Workspace(spark, data_dir)
    snapshot_table = workspace.attach("price_snapshot")
    history = workspace.copy_of("price_history")
    workspace.load(
        snapshot_table,
        history,
        replace(PRICES, open_end=FAR_FUTURE),
        NEXT_RUN_DATE,
        Mode.DELTA,
    )
    workspace.load(snapshot_table, history, PRICES, NEXT_RUN_DATE, Mode.DELTA)
    return _read_price_history(history)


def open_end_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safely migrate the open end date from 9999-12-31 to null by rewriting open versions before loading."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    migrated_spec = migrate_open_end(history, STORES, None)
    workspace.load(
        workspace.attach("store_delta"),
        history,
        migrated_spec,
        NEXT_RUN_DATE,
        Mode.DELTA,
    )
    return _read_store_history(history)


def new_tracked_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start tracking `store_format`, backfilling it so the next load does not create a version for every store."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.create(
        "staging_stores", replace_char_varchar_with_string(STAGING_SCHEMA)
    )
    history = workspace.copy_of("store_history")
    snapshot_df = workspace.read("store_snapshot_v2")
    delta_df = workspace.read("store_delta_v2")
    store_format_field = snapshot_df.schema["store_format"]
    add_column(staging, store_format_field)
    add_tracked_column(history, store_format_field, snapshot_df, STORES)
    for day_offset, (source_df, mode) in enumerate(
        [(snapshot_df, Mode.FULL), (delta_df, Mode.DELTA)], 1
    ):
        workspace.load(
            save_rows(source_df, staging.name).name,
            history,
            STORES,
            RUN_DATE + timedelta(days=day_offset),
            mode,
        )
    return format_date_columns(
        history.read().select(*staging.latest().schema.names, *STORES.audit)
    )


def null_open_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily loads (snapshot, delta, snapshot) into a new history table with null open end dates."""
    workspace = Workspace(spark, data_dir)
    spec = replace(STORES, open_end=None)
    history = workspace.create(
        "stores", spec.history_schema(replace_char_varchar_with_string(STAGING_SCHEMA))
    )
    for day_offset, source_table in enumerate(
        ("store_snapshot", "store_delta", "store_snapshot")
    ):
        mode = Mode.FULL if source_table == "store_snapshot" else Mode.DELTA
        workspace.load(
            workspace.attach(source_table),
            history,
            spec,
            RUN_DATE + timedelta(days=day_offset),
            mode,
        )
    return _read_store_history(history)


def reordered_no_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily loads into a history table with custom column names and order, and no active flag."""
    workspace = Workspace(spark, data_dir)
    spec = replace(STORES, start="valid_from", end="valid_to")
    history = workspace.create(
        "stores",
        "valid_from date, valid_to date, value bigint, location string, store_id string",
    )
    workspace.load(
        workspace.attach("store_snapshot"), history, spec, RUN_DATE, Mode.FULL
    )
    workspace.load(
        workspace.attach("store_delta"), history, spec, NEXT_RUN_DATE, Mode.DELTA
    )
    return _read_store_history(history)


def reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactivate closed stores with a delta three days after a full refresh, leaving a gap in their history."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    workspace.load(
        workspace.attach("store_snapshot"), history, STORES, RUN_DATE, Mode.FULL
    )
    workspace.load(
        workspace.attach("store_delta"),
        history,
        STORES,
        RUN_DATE + timedelta(days=3),
        Mode.DELTA,
    )
    return _read_store_history(history)


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same delta twice, then again the next day, and return the reports. Only the first load changes rows."""
    workspace = Workspace(spark, data_dir)
    source_table = workspace.attach("store_delta")
    history = workspace.copy_of("store_history")
    reports = [
        workspace.load(source_table, history, STORES, run_date, Mode.DELTA)
        for run_date in (RUN_DATE, RUN_DATE, NEXT_RUN_DATE)
    ]
    attempts = [
        (
            attempt,
            str(report.run_date),
            report.return_code,
            report.rows_inserted,
            report.rows_updated,
        )
        for attempt, report in enumerate(reports, 1)
    ]
    return create_local_df(
        spark,
        attempts,
        f"attempt int, run_date string, return_code int, {_CHANGE_COLUMNS}",
    )


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a full refresh before it commits, retry it, then run it once more.

    Return one row per attempt with its change counts and the row counts visible to readers afterwards.
    """
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    stage_load(workspace.read("store_snapshot"), history, STORES, RUN_DATE, Mode.FULL)
    attempts = [(1, 0, 0, *_count_history_rows(history))]
    for attempt in (2, 3):
        report = workspace.load(
            workspace.attach("store_snapshot"), history, STORES, RUN_DATE, Mode.FULL
        )
        attempts.append(
            (
                attempt,
                report.rows_inserted,
                report.rows_updated,
                *_count_history_rows(history),
            )
        )
    return create_local_df(
        spark, attempts, f"attempt int, {_CHANGE_COLUMNS}, {_SIZE_COLUMNS}"
    )


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the snapshot and the delta concurrently against the same store history.

    The snapshot commits first. The delta then detects a write conflict and retries against the updated
    history, so neither update is lost. Return one row per load with the table's resulting row counts.
    """
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    source_dfs = {
        Mode.FULL: workspace.read("store_snapshot"),
        Mode.DELTA: workspace.read("store_delta"),
    }
    staged_loads = _run_in_parallel(
        spark,
        lambda mode: stage_load(source_dfs[mode], history, STORES, RUN_DATE, mode),
        source_dfs,
    )

    results = []
    for mode, staged_load in zip(source_dfs, staged_loads):
        try:
            report, retried = staged_load.publish(), False
        except ConflictError:
            report, retried = (
                load(source_dfs[mode], history, STORES, RUN_DATE, mode),
                True,
            )
        workspace.record("load", asdict(report))
        results.append(
            (
                mode.value,
                retried,
                report.return_code,
                report.rows_inserted,
                report.rows_updated,
                *_count_history_rows(history),
            )
        )
    schema = f"mode string, started_over boolean, return_code int, {_CHANGE_COLUMNS}, {_SIZE_COLUMNS}"
    return create_local_df(spark, results, schema)


def procedure_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded load procedure call against its own clone of the target and return the results."""
    workspace = Workspace(spark, data_dir)
    _run_in_parallel(spark, workspace.attach, CALLABLE_TABLES)

    def run_request(request: Row) -> RunReport:
        arguments = request.asDict()
        prefix = f"call_{arguments.pop('request_id')}".replace("-", "_")
        target_table = request.target_table
        if target_table and target_table.lower() in CALLABLE_TABLES:
            workspace.copy_of(target_table.lower(), prefix)

        # Prefix the requested target so it can only resolve to this call's clone, never to an input table.
        arguments["target_table"] = target_table and workspace.name(
            f"{prefix}_{target_table}"
        )
        arguments["source_table"] = request.source_table and workspace.name(
            request.source_table
        )
        report = call_load(spark, **arguments)
        workspace.record(prefix, asdict(report))
        return report

    requests = workspace.read("load_requests").collect()
    results = [
        (
            request.request_id,
            report.return_code,
            report.rows_inserted,
            report.rows_updated,
        )
        for request, report in zip(
            requests, _run_in_parallel(spark, run_request, requests)
        )
    ]
    return create_local_df(
        spark, results, f"request_id bigint, return_code int, {_CHANGE_COLUMNS}"
    )


def _run_in_parallel(spark: SparkSession, task: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
    return [future.result() for future in futures]


def create_batches_table(workspace: Workspace) -> Table:
    """Create a table of source batches for the queued runs, organized by run."""
    queued_run_ids = [run.run_id for run in workspace.read("load_runs").collect()]
    batches_df = workspace.read("store_batches").filter(
        F.col("run_id").isin(queued_run_ids)
    )
    batches = workspace.create("batches", batches_df.schema)
    backlog.store_batches(batches_df, batches)
    return batches


def run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued runs in order, stopping halfway and resuming from the persisted state."""
    workspace = Workspace(spark, data_dir)
    runs_df = workspace.read("load_runs")
    batches = create_batches_table(workspace)
    history = workspace.copy_of("store_history")
    backlog.apply_pending_runs(
        runs_df, batches, history, STORES, stop_after=runs_df.count() // 2
    )

    reopened_history = Table.open(spark, history.name)
    backlog.apply_pending_runs(runs_df, batches, reopened_history, STORES)
    return _read_store_history(reopened_history)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued runs and return the run log with each run's return code and row counts."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    backlog.apply_pending_runs(
        workspace.read("load_runs"), create_batches_table(workspace), history, STORES
    )
    return backlog.read_run_log(history).select(
        "run_id", "mode", "source_rows", "return_code", "rows_inserted", "rows_updated"
    )
