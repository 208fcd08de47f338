"""Pre-load validation checks and history table audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import format_date_columns
from dimledger.operators import audit, validation
from dimledger.operators.structure import validate_load_calls
from dimledger.plans.procedure import MAX_KEYS
from dimledger.retail.model import (
    CALLABLE_TABLES,
    LEGACY_OPEN_END,
    PRICES,
    RUN_DATE,
    STAGING_SCHEMA,
    STORES,
    Workspace,
    read,
)
from dimledger.spec import FAR_FUTURE


def _union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(table).alias("target_table"), "*")
        for table, df in results.items()
    )
    return format_date_columns(reduce(DataFrame.unionByName, labelled_dfs))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each validation rule for loading the raw feed into the legacy history."""
    source_df = read(spark, data_dir, "store_feed").select(*STAGING_SCHEMA.names)
    return validation.validate(
        source_df, read(spark, data_dir, "legacy_history"), STORES, RUN_DATE
    )


def call_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all structural issues in the recorded load calls, using only the catalog schemas."""
    workspace = Workspace(spark, data_dir)
    table_columns = {table: workspace.read(table).columns for table in CALLABLE_TABLES}
    return validate_load_calls(
        workspace.read("load_requests"), table_columns, MAX_KEYS
    ).select("request_id", "rule", "column_names")


def target_duplicate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with multiple current versions in the legacy history, which block every load into it."""
    return format_date_columns(
        validation.duplicate_current_keys(
            read(spark, data_dir, "legacy_history"), STORES
        )
    )


def run_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each queued run is dated too early for the store history or the legacy history."""
    runs_df = read(spark, data_dir, "load_runs")
    results = {
        table: validation.check_run_dates(read(spark, data_dir, table), STORES, runs_df)
        for table in ("store_history", "legacy_history")
    }
    return _union_table_results(results).select(
        "target_table", "run_id", "latest_start", "later_rows", "passed"
    )


def open_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which open-end sentinels are valid for each history, and count the open versions each would miss."""
    sentinels = (None, LEGACY_OPEN_END, FAR_FUTURE)
    results = {
        table: validation.check_open_ends(
            read(spark, data_dir, table), spec, sentinels, RUN_DATE
        )
        for table, spec in (
            ("store_history", STORES),
            ("legacy_history", STORES),
            ("price_history", PRICES),
        )
    }
    return _union_table_results(results).fillna({"open_end": "none"})


def history_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy history rows that violate the loader's invariants, each labelled with its violation."""
    return format_date_columns(
        audit.audit_rows(read(spark, data_dir, "legacy_history"), STORES, RUN_DATE)
    )


def history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a store's legacy versions overlap, which would duplicate fact rows in joins."""
    return format_date_columns(
        audit.find_overlaps(read(spark, data_dir, "legacy_history"), STORES)
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between a store's closure and its reactivation."""
    return format_date_columns(
        audit.find_gaps(read(spark, data_dir, "store_history"), STORES)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy and new histories version by version for migration sign-off."""
    legacy_df = read(spark, data_dir, "legacy_history")
    new_df = read(spark, data_dir, "store_history")
    return audit.reconcile(legacy_df, new_df, STORES, [LEGACY_OPEN_END, FAR_FUTURE])
