"""Rebuild, repair and maintenance jobs for the store history."""

from datetime import date
from string import whitespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import format_date_columns
from dimledger.operators import backfill
from dimledger.plans import upkeep
from dimledger.retail.model import (
    FEED,
    LEGACY_OPEN_END,
    RECEIPTS,
    STAGING_SCHEMA,
    STORES,
    Workspace,
)
from dimledger.sources.tables import PART_COLUMN, Table
from dimledger.spec import Mode

LAST_GOOD_LOAD = date(2022, 6, 30)
ARCHIVE_BEFORE = date(2022, 1, 1)

# When rows conflict, keep the one that sorts highest by these columns.
_TIEBREAK_COLUMNS = ("value", "location")


def _states_by_effective_date(workspace: Workspace) -> DataFrame:
    states_df = backfill.get_daily_states(
        workspace.read("store_feed"), STORES, FEED.changed_at, [FEED.message_id]
    )
    return states_df.select(*STAGING_SCHEMA.names, STORES.start)


def rebuild_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new history from the change feed alone, starting each version on its effective date."""
    workspace = Workspace(spark, data_dir)
    versions_df = backfill.history_from_states(
        _states_by_effective_date(workspace), STORES
    )
    return format_date_columns(
        upkeep.save_history(versions_df, workspace.name("stores"), STORES).read()
    )


def rebuild_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the full-load snapshots, including closures and reactivations."""
    workspace = Workspace(spark, data_dir)
    full_runs_df = workspace.read("load_runs").filter(
        F.lower(F.btrim("refresh_type", F.lit(whitespace))) == Mode.FULL.value
    )
    versions_df = backfill.history_from_snapshots(
        workspace.read("store_batches"),
        full_runs_df,
        STORES,
        "run_id",
        _TIEBREAK_COLUMNS,
    )
    return format_date_columns(
        upkeep.save_history(versions_df, workspace.name("stores"), STORES).read()
    )


def late_changes_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and backdated feed changes, which a regular load would reject, into the history."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    upkeep.splice_history(history, _states_by_effective_date(workspace), STORES)
    return format_date_columns(history.read())


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the legacy history's versions into the store history, keyed on store and start date."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    legacy_df = workspace.read("legacy_history")
    return format_date_columns(
        upkeep.upsert_versions(
            history, legacy_df, STORES, workspace.name("rejected_versions")
        )
    )


def compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history: drop empty versions and merge identical adjacent ones left by same-day reruns."""
    return format_date_columns(
        upkeep.compact_history(
            Workspace(spark, data_dir).copy_of("store_history"), STORES
        )
    )


def repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a valid history from the legacy one, quarantining the dropped versions."""
    workspace = Workspace(spark, data_dir)
    legacy_df = workspace.read("legacy_history")
    target_name = workspace.name("stores")
    quarantine_name = workspace.name("dropped_versions")
    repaired = upkeep.repair_history(
        legacy_df,
        STORES,
        target_name,
        quarantine_name,
        LEGACY_OPEN_END,
        _TIEBREAK_COLUMNS,
    )
    return format_date_columns(repaired.read())


def rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all loads after LAST_GOOD_LOAD so they can be rerun with corrected input."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    workspace.record(
        "rollback", upkeep.roll_back_history(history, STORES, LAST_GOOD_LOAD).asDict()
    )
    return format_date_columns(history.read())


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions that ended before ARCHIVE_BEFORE by year, and return every version with its destination."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    archive_table = workspace.create("store_archive", history.latest().schema)
    upkeep.archive_history(history, archive_table, STORES, ARCHIVE_BEFORE)
    archived_df = archive_table.read_parts().withColumns(
        {
            "destination": F.lit("archive"),
            "archive_year": F.col(PART_COLUMN).cast("int"),
        }
    )
    live_df = history.read().withColumn("destination", F.lit("live"))
    return format_date_columns(
        archived_df.drop(PART_COLUMN).unionByName(live_df, allowMissingColumns=True)
    )


def placeholder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder versions (inferred members) for stores that have receipts but are not yet in the dimension."""
    workspace = Workspace(spark, data_dir)
    history = Table.copy(
        spark, workspace.name("stores"), workspace.attach("store_history")
    )
    added_count = upkeep.add_placeholders(
        history, workspace.read("store_receipts"), STORES, RECEIPTS.day()
    )
    workspace.record("placeholders", {"added": added_count})
    return format_date_columns(history.read())
