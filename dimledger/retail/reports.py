"""Reports on the history tables: point-in-time queries, change events and temporal joins with receipts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import date_literal, format_date_columns
from dimledger.operators import events, lineage, timeline
from dimledger.operators.backfill import get_daily_states
from dimledger.operators.temporal_joins import (
    point_in_time_join,
    join_histories,
    restated_spans,
)
from dimledger.operators.versions import number_versions
from dimledger.retail.model import (
    FEED,
    PRICES,
    RECEIPT_SCHEMA,
    RECEIPTS,
    RUN_DATE,
    STORES,
    read,
)

FIRST_REPORTED_DAY = date(2020, 1, 1)
LAST_YEAR_END = date(2021, 12, 31)
PRIOR_YEAR_DATE = date(2021, 10, 26)


def _read_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "store_history").drop(STORES.flag)


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store versions that were valid at the end of last year."""
    return format_date_columns(
        timeline.as_of(_read_store_history(spark, data_dir), STORES, LAST_YEAR_END)
    )


def history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net store additions, removals and changes over the past year."""
    return timeline.diff_between(
        _read_store_history(spark, data_dir), STORES, PRIOR_YEAR_DATE, RUN_DATE
    )


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the store history to insert, update and delete events for downstream systems."""
    return format_date_columns(
        events.build_change_log(_read_store_history(spark, data_dir), STORES)
    )


def daily_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions opened and closed per load date, to detect unusually large or truncated loads."""
    churn_df = events.compute_daily_churn(_read_store_history(spark, data_dir), STORES)
    return format_date_columns(
        churn_df.withColumnRenamed("keys_touched", "stores_touched")
    )


def history_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store version a version number and a stable surrogate key for fact tables to reference."""
    return format_date_columns(
        number_versions(
            _read_store_history(spark, data_dir).select("store_id", "start_date"),
            STORES,
        )
    )


def month_end_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store count and total value per location at each past month end."""
    snapshots_df = timeline.month_end_snapshots(
        _read_store_history(spark, data_dir),
        STORES,
        ["location", "value"],
        FIRST_REPORTED_DAY,
        RUN_DATE,
    )
    totals_df = snapshots_df.groupBy("month_end", "location").agg(
        F.count("*").alias("stores"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total_value"),
    )
    return format_date_columns(totals_df)


def time_weighted_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's mean value per year, weighting each version by the number of days it was valid."""
    return timeline.time_weighted_by_year(
        _read_store_history(spark, data_dir),
        STORES,
        "value",
        FIRST_REPORTED_DAY,
        RUN_DATE,
    )


def receipts_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate receipts and join each to the store version that was valid on its sale date."""
    spans = timeline.valid_spans(
        _read_store_history(spark, data_dir),
        STORES,
        ["location", "value", "start_date"],
    )
    return format_date_columns(_join_receipts_to_spans(spark, data_dir, spans))


def receipts_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked receipts affected by backdated feed changes, with the old and new store state."""
    daily_states_df = get_daily_states(
        read(spark, data_dir, "store_feed"), STORES, FEED.changed_at, [FEED.message_id]
    )
    spans = restated_spans(
        _read_store_history(spark, data_dir), daily_states_df, STORES, [FEED.message_id]
    )
    restated_df = _join_receipts_to_spans(spark, data_dir, spans).filter("matched")
    change_columns = (
        "old_location",
        "old_value",
        FEED.message_id,
        "new_location",
        "new_value",
    )
    return restated_df.select(*RECEIPT_SCHEMA.names, "kind", *change_columns)


def _join_receipts_to_spans(
    spark: SparkSession, data_dir: str, spans: DataFrame
) -> DataFrame:
    receipts_df = read(spark, data_dir, "store_receipts")
    return point_in_time_join(
        receipts_df,
        spans,
        RECEIPTS.keys,
        RECEIPTS.day(),
        [RECEIPTS.fact_id],
        drop_copies=True,
    )


def revenue_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue by store location at the time of sale (as-was) and by current location (as-is).

    Receipts are pre-aggregated by store and day before the location lookup.
    """
    basis_dates = F.stack(
        F.lit(2),
        F.lit("as_was"),
        F.to_date("sold_at"),
        F.lit("as_is"),
        date_literal(RUN_DATE),
    )
    sales_df = (
        read(spark, data_dir, "store_receipts")
        .filter(F.col("sold_at").isNotNull())
        .distinct()
        .select(
            "store_id",
            "amount",
            F.year("sold_at").alias("sale_year"),
            basis_dates.alias("basis", "day"),
        )
        .groupBy("store_id", "basis", "sale_year", "day")
        .agg(F.count("*").alias("receipts"), F.sum("amount").alias("revenue"))
    )
    location_spans = timeline.valid_spans(
        _read_store_history(spark, data_dir), STORES, ["location"]
    )
    return (
        point_in_time_join(sales_df, location_spans, STORES.keys, F.col("day"))
        .groupBy("basis", "sale_year", "location")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.coalesce(F.sum("revenue"), F.lit(0))
            .cast("decimal(22,2)")
            .alias("revenue"),
        )
    )


def price_store_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join the price and store histories, splitting each price version at its store's version boundaries."""
    joined_df = join_histories(
        read(spark, data_dir, "price_history"),
        PRICES,
        _read_store_history(spark, data_dir),
        STORES,
    )
    return format_date_columns(
        joined_df.select(
            *PRICES.keys,
            "valid_from",
            "start_date",
            "from_date",
            "to_date",
            "price",
            "location",
            "value"
        )
    )


def rekeyed_store_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stores through any number of key changes and map each store ID to the original ID."""
    predecessors_df = lineage.find_predecessors(
        _read_store_history(spark, data_dir), STORES
    )
    return lineage.trace_origins(predecessors_df).withColumnsRenamed(
        {"key": "store_id", "predecessor": "predecessor_id", "origin": "origin_id"}
    )
