"""Jobs that load CSV files and raw batches into staging tables."""

from pyspark.sql import DataFrame, SparkSession

from dimledger.functions.days import format_date_columns
from dimledger.operators import screening
from dimledger.operators.lines import (
    build_file_report,
    count_null_fields,
    parse_positional_fields,
)
from dimledger.plans.backlog import screen_batches
from dimledger.plans.staging import QUARANTINE_SCHEMA, ingest_lines
from dimledger.retail.model import (
    PRICES,
    STAGING_SCHEMA,
    STORE_FILES,
    STORES,
    Workspace,
    read,
)
from dimledger.sources.stage import Stage
from dimledger.sources.tables import Table


def upload_stage_files(workspace: Workspace) -> Stage:
    """Upload one gzip file per file name in `stage_lines`, skipping existing files, and return the stage."""
    stage = workspace.stage()
    stage.upload(workspace.read("stage_lines"), skip_present=True)
    return stage


def load_from_stage(
    workspace: Workspace, table: Table, one_row_per_store: bool
) -> None:
    """Overwrite `table` with the store files' valid rows and `rejected_lines` with their invalid lines."""
    quarantine = Table.create(
        workspace.spark, workspace.name("rejected_lines"), QUARANTINE_SCHEMA
    )
    keys = STORES.keys if one_row_per_store else ()
    ingest_lines(
        upload_stage_files(workspace).lines(),
        STORE_FILES,
        STAGING_SCHEMA,
        table,
        quarantine,
        keys,
        replace=True,
    )


def refresh_staging(workspace: Workspace) -> Table:
    """Reload and return the staging table with the valid staged lines. The overwrite is atomic and idempotent."""
    staging = Table.create(
        workspace.spark, workspace.name("staging_stores"), STAGING_SCHEMA
    )
    load_from_stage(workspace, staging, one_row_per_store=False)
    return staging


def stage_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store staging table and load every valid line from the staged files."""
    return refresh_staging(Workspace(spark, data_dir)).read()


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files by column position into a table with extra audit columns, which stay null."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.create("staging_stores", STORES.history_schema(STAGING_SCHEMA))
    load_from_stage(workspace, staging, one_row_per_store=False)
    return format_date_columns(staging.read())


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null fields per staged file to detect exports that are empty or missing a column."""
    return count_null_fields(
        upload_stage_files(Workspace(spark, data_dir)), STAGING_SCHEMA.names
    )


def stage_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three fields of the staged files as strings, without casting or loading them."""
    return parse_positional_fields(
        upload_stage_files(Workspace(spark, data_dir)).lines(), STORE_FILES, width=3
    )


def stage_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per store file, and flag duplicate uploads."""
    return build_file_report(
        upload_stage_files(Workspace(spark, data_dir)), STAGING_SCHEMA, STORES.keys
    )


def source_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate store keys within each run's batch, which would cause the batch to be rejected."""
    return screening.find_duplicate_keys(
        read(spark, data_dir, "store_batches"), ["run_id", *STORES.keys]
    )


def batch_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch for loading: deduplicate identical rows and quarantine null or conflicting keys."""
    workspace = Workspace(spark, data_dir)
    batches_df = workspace.read("store_batches")
    quarantine = workspace.create(
        "rejected_rows", f"{batches_df.schema.toDDL()}, copies bigint, verdict string"
    )
    return screen_batches(
        batches_df,
        STORES,
        workspace.create("clean_batches", batches_df.schema),
        quarantine,
    )


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which combinations of the five price key columns uniquely identify a price."""
    return screening.profile_keys(
        read(spark, data_dir, "price_snapshot"), sorted(PRICES.keys)
    )
