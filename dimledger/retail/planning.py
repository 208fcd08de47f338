"""Estimates and models for planning loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.functions.days import format_date_columns
from dimledger.operators import estimates, models
from dimledger.retail.model import FEED, RUN_DATE, STORES, read

HORIZON_DAYS = 90


def feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily and cumulative distinct store counts, to size daily and catch-up loads."""
    counts_df = estimates.estimate_daily_key_counts(
        read(spark, data_dir, "store_feed"), FEED.keys, F.to_date(FEED.received_at)
    )
    return format_date_columns(
        counts_df.toDF("received_date", "deliveries", "stores", "stores_so_far")
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stores account for at least 1% of the feed and would cause skew when grouping by store."""
    return estimates.estimate_frequent_keys(
        read(spark, data_dir, "store_feed"), "store_id", share=0.01
    )


def version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime percentiles of closed versions, to help choose load frequency and retention."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return estimates.estimate_version_lifetimes(
        read(spark, data_dir, "store_history"), STORES, quantiles
    )


def change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of stores a full refresh would change, to detect a bad export before loading it."""
    snapshot_df = read(spark, data_dir, "store_snapshot")
    history_df = read(spark, data_dir, "store_history")
    return estimates.estimate_change_rate(
        snapshot_df, history_df, STORES, tolerance=0.02
    )


def change_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's change probability, predicted as of HORIZON_DAYS ago, against the actual outcome."""
    cutoff = RUN_DATE - timedelta(days=HORIZON_DAYS)
    return models.predict_change_probability(
        read(spark, data_dir, "store_history"), STORES, cutoff, HORIZON_DAYS
    )


def suspect_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the snapshot's value changes and flag outliers as likely data entry errors."""
    snapshot_df = read(spark, data_dir, "store_snapshot")
    history_df = read(spark, data_dir, "store_history")
    return models.score_changes(snapshot_df, history_df, STORES, "value", threshold=4.0)
