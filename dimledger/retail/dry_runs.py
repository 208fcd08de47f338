"""Dry runs that preview how the daily snapshot would change a history table. Nothing is written."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import format_date_columns
from dimledger.operators import changes, versions
from dimledger.retail.model import PRICES, RUN_DATE, STORES, Workspace, read
from dimledger.spec import Mode


def _read_snapshot_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "store_snapshot"), read(
        spark, data_dir, "store_history"
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all store versions by qualified table name, using the schema inferred by the catalog."""
    return format_date_columns(Workspace(spark, data_dir).read("store_history"))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current store versions, reading the history by table name."""
    return format_date_columns(
        versions.current_rows(Workspace(spark, data_dir).read("store_history"), STORES)
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the snapshot rows and current versions. Fingerprints match if and only if the rows are equal."""
    snapshot_df, history_df = _read_snapshot_and_history(spark, data_dir)
    source_df, target_df = (
        versions.with_fingerprint(df, STORES).select(
            F.lit(side).alias("side"), *snapshot_df.columns, "fingerprint"
        )
        for side, df in (
            ("source", snapshot_df),
            ("target", versions.current_rows(history_df, STORES)),
        )
    )
    return source_df.unionByName(target_df)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores in the snapshot that have no current version, whether new or reactivated."""
    return format_date_columns(
        changes.new_rows(*_read_snapshot_and_history(spark, data_dir), STORES)
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new values of stores whose snapshot row differs from their current version."""
    return changes.find_changed_rows(
        *_read_snapshot_and_history(spark, data_dir), STORES
    )


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions that a load would close because their store changed."""
    return format_date_columns(
        changes.find_superseded_rows(
            *_read_snapshot_and_history(spark, data_dir), STORES, RUN_DATE
        )
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions that a full refresh would close because their store is not in the snapshot."""
    return format_date_columns(
        changes.find_missing_rows(*_read_snapshot_and_history(spark, data_dir), STORES)
    )


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that a load would open for new and changed stores."""
    return _pending_changes(spark, data_dir, STORES.is_current())


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superseded or missing versions as they would be stored after a full refresh closes them."""
    return _pending_changes(spark, data_dir, ~STORES.is_current())


def _pending_changes(spark: SparkSession, data_dir: str, wanted: Column) -> DataFrame:
    pending_df = changes.change_set(
        *_read_snapshot_and_history(spark, data_dir), STORES, RUN_DATE, Mode.FULL
    )
    return format_date_columns(pending_df.filter(wanted).drop("merge_action"))


def change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions that a full refresh would open or close."""
    return format_date_columns(
        changes.change_set(
            *_read_snapshot_and_history(spark, data_dir), STORES, RUN_DATE, Mode.FULL
        )
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores that a full refresh would classify as new, changed, corrected, unchanged or missing."""
    return changes.change_summary(
        *_read_snapshot_and_history(spark, data_dir), STORES, RUN_DATE, Mode.FULL
    )


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten pending changes of a delta load in deterministic order."""
    pending_df = changes.change_set(
        *_read_snapshot_and_history(spark, data_dir), STORES, RUN_DATE, Mode.DELTA
    )
    return format_date_columns(
        changes.preview_changes(pending_df.drop("merge_action"), STORES, size=10)
    )


def changed_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changed columns for each price, including changes to or from null and within nested values."""
    snapshot_df = read(spark, data_dir, "price_snapshot")
    history_df = read(spark, data_dir, "price_history")
    return format_date_columns(
        changes.find_changed_columns(snapshot_df, history_df, PRICES)
    )
