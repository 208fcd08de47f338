"""Test estimates against exact results, and the change model against held-out outcomes."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dimledger import HistorySpec
from dimledger.operators import estimates, models
from dimledger.operators.maintenance import roll_back
from dimledger.retail import planning
from dimledger.retail.model import RUN_DATE, read
from tests.helpers import (
    STORES,
    to_multiset,
    connect_duckdb,
    history,
    october_date,
    staging,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.1"


def test_key_count_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        WITH seen AS (SELECT received_at::DATE AS day, store_id FROM store_feed WHERE store_id IS NOT NULL)
        SELECT day::VARCHAR, count(*), count(DISTINCT store_id),
               (SELECT count(DISTINCT store_id) FROM seen earlier WHERE earlier.day <= seen.day)
        FROM seen GROUP BY day ORDER BY day""")
    actual_rows = sorted(planning.feed_key_counts(spark, str(data_dir)).collect())
    for row, expected in zip(actual_rows, exact_counts.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


def test_key_counts_ignore_duplicates_and_partitioning(spark):
    df = spark.range(150_000, numPartitions=1).withColumn("day", F.col("id") % 2)
    duplicated_df = df.unionByName(df).repartition(7)
    expected_df, actual_df = (
        estimates.estimate_daily_key_counts(input_df, ["id"], F.col("day"))
        for input_df in (df, duplicated_df)
    )
    assert to_multiset(expected_df.drop("row_count")) == to_multiset(
        actual_df.drop("row_count")
    )


def test_estimates_count_empty_string_keys_and_ignore_null_keys(spark):
    df = staging(spark, [("", None, None), ("", None, None), (None, None, None)])
    assert to_multiset(
        estimates.estimate_daily_key_counts(df, ["store_id"], F.lit(0))
    ) == to_multiset([(0, 2, 1, 1)])
    assert to_multiset(
        estimates.estimate_frequent_keys(df, "store_id", 0.01)
    ) == to_multiset([("", 2, 2)])


def test_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact_counts = dict(
        connect_duckdb(data_dir)
        .sql("SELECT store_id, count(store_id) FROM store_feed GROUP BY 1")
        .fetchall()
    )
    total = sum(exact_counts.values())
    hot_keys = planning.hot_keys(spark, str(data_dir)).collect()
    assert (
        {row.store_id for row in hot_keys}
        >= {key for key, count in exact_counts.items() if count >= 0.01 * total}
        != set()
    )
    for row in hot_keys:
        assert exact_counts[row.store_id] >= 0.005 * total
        assert row.row_estimate == pytest.approx(
            exact_counts[row.store_id], abs=0.001 * total
        )
        assert row.total_rows == total


def test_lifetime_quantiles_are_within_rank_tolerance(spark, data_dir):
    lifetimes = connect_duckdb(data_dir).sql(
        """
        SELECT year(end_date), list(end_date - start_date + 1) FROM store_history
        WHERE end_date BETWEEN start_date AND DATE '9999-12-30' GROUP BY 1 ORDER BY 1"""
    )
    actual_rows = sorted(planning.version_lifetimes(spark, str(data_dir)).collect())
    for row, (year, durations) in zip(actual_rows, lifetimes.fetchall(), strict=True):
        assert row[:2] == (year, len(durations))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in durations
            assert sum(duration <= estimate for duration in durations) >= (
                quantile - 0.002
            ) * len(durations)
            assert sum(duration < estimate for duration in durations) <= (
                quantile + 0.002
            ) * len(durations)


def test_sampled_change_rate_is_within_tolerance_for_large_input(spark):
    source_df = spark.range(0, 900_000).select(
        "id", (F.col("id") % 4 == 0).alias("state")
    )
    null_date = F.lit(None).cast("date")
    history_df = spark.range(100_000, 1_000_000).withColumns(
        {"state": F.lit(False), "start_date": null_date, "end_date": null_date}
    )
    rates = dict(
        estimates.estimate_change_rate(
            source_df, history_df, HistorySpec("id")
        ).collect()
    )
    assert rates == pytest.approx(
        {"new": 0.1, "changed": 0.2, "unchanged": 0.6, "missing": 0.1}, abs=0.01
    )
    assert sum(rates.values()) == pytest.approx(1)
    assert rates == dict(
        estimates.estimate_change_rate(
            source_df.repartition(3), history_df, HistorySpec("id")
        ).collect()
    )


def test_change_rate_is_exact_for_small_input(spark):
    source_df = staging(spark, [("A", None, 1), ("B", None, 1), ("C", None, None)])
    versions = [
        ("A", None, 1, None),
        ("A", None, 2, october_date(1)),
        ("C", None, None, None),
        ("D", None, 1, None),
    ]
    history_df = history(spark, [(*version, None, "N") for version in versions])
    assert {
        rate
        for _, rate in estimates.estimate_change_rate(
            source_df, history_df, STORES
        ).collect()
    } == {0.25}
    assert {
        rate
        for _, rate in estimates.estimate_change_rate(
            source_df.limit(0), history_df.limit(0), STORES
        ).collect()
    } == {0}


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_meets_baseline_auc_and_is_calibrated_on_holdout(spark, data_root, scale):
    predictions = planning.change_likelihood(spark, str(data_root / scale)).toPandas()
    assert compute_roc_auc(predictions.score, predictions.changed) >= compute_roc_auc(
        predictions.recent_versions, predictions.changed
    )
    assert predictions.score.mean() == pytest.approx(
        predictions.changed.mean(), abs=0.05
    )


def test_model_scores_stores_active_at_cutoff_with_correct_labels(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """
        SELECT store_id, count(*) FILTER (start_date BETWEEN cutoff - 364 AND cutoff),
               count(*) FILTER (start_date BETWEEN cutoff + 1 AND cutoff + 90) > 0
        FROM (SELECT *, DATE '2022-07-28' AS cutoff FROM store_history) GROUP BY store_id
        HAVING bool_or(cutoff BETWEEN coalesce(start_date, cutoff) AND coalesce(end_date, cutoff))"""
    )
    assert to_multiset(
        planning.change_likelihood(spark, str(data_dir)).drop("score")
    ) == to_multiset(expected.fetchall())


def test_model_has_no_leakage_from_after_cutoff(spark, data_root):
    cutoff = RUN_DATE - timedelta(days=90)
    history_df = read(spark, str(data_root / "sf0.01"), "store_history")
    scores = [
        to_multiset(
            models.predict_change_probability(df, STORES, cutoff, 90).drop("changed")
        )
        for df in (
            history_df,
            roll_back(history_df, STORES, cutoff).drop("active_flag").repartition(5),
        )
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    "start", [None, october_date(1)], ids=["one outcome", "no training rows"]
)
def test_model_handles_single_class_or_empty_training_data(spark, start):
    history_df = history(spark, [("A", None, None, start, None, None)])
    (row,) = models.predict_change_probability(
        history_df, STORES, october_date(1), 90
    ).collect()
    assert 0 < row.score < 1


def test_change_score_is_null_when_past_changes_have_no_variance(spark):
    versions = [
        (f"S{key}", None, 7 * 3**day, october_date(1 + day), None, None)
        for key in range(40)
        for day in range(3)
    ]
    scored_df = models.score_changes(
        staging(spark, [("S1", None, 5)]), history(spark, versions), STORES, "value"
    )
    assert to_multiset(scored_df) == to_multiset([("S1", 63, 5, None, False)])
