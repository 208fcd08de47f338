"""Streaming jobs that replay the stored tables as their input.

The input is split into several deliveries. Each job stops after every delivery and resumes
from its checkpoint, and the result is read from its sink table.
"""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from dimledger.functions.days import date_literal, format_date_columns
from dimledger.functions.schemas import replace_char_varchar_with_string
from dimledger.operators.timeline import valid_spans
from dimledger.plans.staging import QUARANTINE_SCHEMA
from dimledger.plans.upkeep import save_rows
from dimledger.retail.loads import create_batches_table
from dimledger.retail.model import (
    FEED,
    FEED_SCHEMA,
    RECEIPT_SCHEMA,
    RECEIPTS,
    RUN_DATE,
    RUN_SCHEMA,
    STAGING_SCHEMA,
    STORES,
    UPLOAD_SCHEMA,
    Workspace,
)
from dimledger.spec import Mode
from dimledger.streaming import facts, feed, loads
from dimledger.streaming.replay import replay_as_stream
from dimledger.streaming.sink import run_available_now

# The date on which the run date's snapshot is loaded into the store history.
CATCH_UP_DAY = date(2022, 10, 29)

_FILE_DELIVERIES = 3


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return F.timestamp_diff(
        "second", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp_col
    )


def _replay_feed(
    workspace: Workspace, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay_as_stream(
        workspace.read("store_feed"),
        FEED_SCHEMA,
        _to_epoch_seconds(FEED.received_at),
        workspace.folder,
        build_writer,
    )


def stage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving store file into staging exactly once, quarantining invalid lines."""
    workspace = Workspace(spark, data_dir)
    stage = workspace.stage()
    staging = workspace.create(
        "staging_stores",
        StructType([StructField("file_name", StringType()), *STAGING_SCHEMA]),
    )
    quarantine = workspace.create("rejected_lines", QUARANTINE_SCHEMA)
    with stage.packed(workspace.read("stage_lines")) as files:
        files_per_delivery = math.ceil(len(files) / _FILE_DELIVERIES) or 1
        for offset in range(0, len(files), files_per_delivery):
            stage.land(files[offset : offset + files_per_delivery])
            run_available_now(
                loads.ingest_arriving_files(
                    stage, STAGING_SCHEMA, staging, quarantine, workspace.checkpoint
                )
            )
    return staging.read()


def arriving_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store history from scratch by loading each run as it arrives on the stream."""
    workspace = Workspace(spark, data_dir)
    batches = create_batches_table(workspace)
    history = workspace.create(
        "stores",
        STORES.history_schema(replace_char_varchar_with_string(STAGING_SCHEMA)),
    )

    def build_writer(runs_df: DataFrame) -> DataStreamWriter:
        return loads.apply_arriving_runs(
            runs_df, batches, history, STORES, workspace.checkpoint
        )

    replay_as_stream(
        workspace.read("load_runs"),
        RUN_SCHEMA,
        F.col("run_id"),
        workspace.folder,
        build_writer,
    )
    return format_date_columns(history.read())


def feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the store history, with at most one version per store and day."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    _replay_feed(
        workspace,
        lambda feed_df: feed.stream_feed_to_history(
            feed_df, FEED, history, STORES, workspace.checkpoint
        ),
    )
    feed.flush_pending_day(history, STORES)
    return format_date_columns(history.read())


def latest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each store's latest state into a staging table, handling late and duplicate messages."""
    workspace = Workspace(spark, data_dir)
    staging = workspace.create(
        "latest_stores",
        "store_id string, location string, value bigint, feed_id bigint, changed_at timestamp_ntz",
    )
    _replay_feed(
        workspace,
        lambda feed_df: feed.upsert_latest_states(
            feed_df, FEED, staging, workspace.checkpoint
        ),
    )
    return staging.read()


def real_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to state changes, dropping redeliveries and no-op updates."""
    workspace = Workspace(spark, data_dir)
    changes = workspace.create(
        "store_changes",
        "feed_id bigint, store_id string, location string, value bigint, "
        "is_first boolean, old_location string, old_value bigint",
    )
    _replay_feed(
        workspace,
        lambda feed_df: feed.append_state_changes(
            feed_df, FEED, changes, workspace.checkpoint
        ),
    )
    return changes.read()


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every feed message: forward those still loadable on their change date and quarantine the rest."""
    workspace = Workspace(spark, data_dir)
    history_df = workspace.read("store_history")
    schema = "feed_id bigint, store_id string, location string, value bigint, change_date date, open_date date"
    loadable, quarantine = (
        workspace.create(name, f"{schema}, route string")
        for name in ("loadable", "not_loadable")
    )

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        return feed.route_by_lateness(
            feed_df,
            FEED,
            history_df,
            STORES,
            loadable,
            quarantine,
            workspace.checkpoint,
        )

    _replay_feed(workspace, build_writer)
    routed_df = loadable.read().unionByName(quarantine.read())
    workspace.record("routes", dict(routed_df.groupBy("route").count().collect()))
    return format_date_columns(routed_df)


def feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the feed, covering duplicates, null keys and late rows."""
    workspace = Workspace(spark, data_dir)
    hourly_metrics = workspace.create(
        "feed_health",
        "hour_start timestamp_ntz, deliveries bigint, messages bigint, "
        "null_keys bigint, undated bigint, late bigint, backdated bigint",
    )
    _replay_feed(
        workspace,
        lambda feed_df: feed.monitor_feed(
            feed_df, FEED, hourly_metrics, workspace.checkpoint
        ),
    )
    return hourly_metrics.read()


def receipts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by store location as of the sale, writing unmatched receipts to a separate table."""
    workspace = Workspace(spark, data_dir)
    locations = save_rows(
        valid_spans(workspace.read("store_history"), STORES, ["location"]),
        workspace.name("store_locations"),
    )
    totals = workspace.create(
        "monthly_revenue",
        "month string, location string, facts bigint, total decimal(22,2)",
    )
    unmatched = workspace.create("unmatched_receipts", RECEIPT_SCHEMA)

    def build_writer(receipts_df: DataFrame) -> DataStreamWriter:
        return facts.maintain_monthly_totals(
            receipts_df,
            RECEIPTS,
            locations.read(),
            ["location"],
            totals,
            unmatched,
            workspace.checkpoint,
        )

    replay_as_stream(
        workspace.read("store_receipts"),
        RECEIPT_SCHEMA,
        F.col("receipt_id"),
        workspace.folder,
        build_writer,
    )
    return totals.read().toDF("sale_month", "location", "receipts", "revenue")


def receipts_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer uploaded receipts with no matching store version, and retry the lookup after the history is updated."""
    workspace = Workspace(spark, data_dir)
    history = workspace.copy_of("store_history")
    uploads_df = workspace.read("receipt_uploads")
    matched = workspace.create(
        "matched_receipts",
        f"{RECEIPT_SCHEMA.toDDL()}, location string, start_date date",
    )
    unmatched = workspace.create("held_receipts", RECEIPT_SCHEMA)
    matcher = facts.FactMatcher(
        RECEIPTS, history, STORES, ["location", "start_date"], matched, unmatched
    )

    def build_writer(receipts_df: DataFrame) -> DataStreamWriter:
        return matcher.match_arriving(
            receipts_df, ["uploaded_at", "upload_id"], workspace.checkpoint
        )

    is_early = F.col("uploaded_at") < date_literal(CATCH_UP_DAY)
    replay_as_stream(
        uploads_df.filter(is_early),
        UPLOAD_SCHEMA,
        _to_epoch_seconds("uploaded_at"),
        workspace.folder,
        build_writer,
        deliveries=2,
    )
    workspace.load(
        workspace.attach("store_snapshot"), history, STORES, RUN_DATE, Mode.DELTA
    )
    workspace.record("retry", {"recovered": matcher.retry_held()})
    replay_as_stream(
        uploads_df.filter(~is_early),
        UPLOAD_SCHEMA,
        _to_epoch_seconds("uploaded_at"),
        workspace.folder,
        build_writer,
        deliveries=2,
    )
    return format_date_columns(
        matcher.read().select(*RECEIPT_SCHEMA.names, "status", *matcher.carry)
    )
