"""Test history operators on the price dimension: composite key, nested columns, null open end date, no active flag."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dimledger import apply_load, validate
from dimledger.operators import audit, backfill, events, maintenance, timeline
from dimledger.operators.versions import current_rows, number_versions, with_fingerprint
from dimledger.retail.model import LEGACY_OPEN_END, PRICES, RUN_DATE, read
from tests.helpers import to_multiset

DAYS = [date(2019, 1, 1), date(2021, 6, 30), RUN_DATE]


@pytest.fixture(scope="module")
def prices(spark, data_root):
    return read(spark, str(data_root / "sf0.01"), "price_history")


def states(history_df, as_of_date):
    return to_multiset(
        with_fingerprint(timeline.as_of(history_df, PRICES, as_of_date), PRICES).select(
            "fingerprint"
        )
    )


@pytest.mark.parametrize(
    "rewrite",
    [
        lambda df: maintenance.compact(df, PRICES).drop("versions_joined"),
        lambda df: maintenance.repair(
            df.unionByName(df), PRICES, LEGACY_OPEN_END, ["price"]
        )[0],
        lambda df: backfill.splice(
            df, df.filter(PRICES.has_days()).drop(PRICES.end), PRICES
        ),
    ],
    ids=["compact", "repair", "splice"],
)
def test_rewrites_preserve_as_of_snapshots_and_pass_validation(prices, rewrite):
    rewritten_df = rewrite(prices)
    assert rewritten_df.dtypes == prices.dtypes
    assert [states(rewritten_df, day) for day in DAYS] == [
        states(prices, day) for day in DAYS
    ]
    empty_source_df = prices.drop(*PRICES.audit).limit(0)
    assert all(
        row.passed
        for row in validate(empty_source_df, rewritten_df, PRICES, RUN_DATE).collect()
    )


def test_diff_counts_match_full_refresh_between_dates(prices):
    old_date, new_date = DAYS[1:]
    change_counts = dict(
        timeline.diff_between(prices, PRICES, old_date, new_date)
        .groupBy("change_type")
        .count()
        .collect()
    )
    before_df = maintenance.roll_back(prices, PRICES, old_date)
    after_df = apply_load(
        timeline.as_of(prices, PRICES, new_date).drop(*PRICES.audit),
        before_df,
        PRICES,
        new_date,
        "full",
    )
    assert (
        after_df.count() - before_df.count()
        == change_counts["added"] + change_counts["changed"]
    )
    assert states(after_df, new_date) == states(prices, new_date)


def test_change_log_and_churn_reconcile_with_current_versions(prices):
    current_count = current_rows(prices, PRICES).count()
    operation_counts = dict(
        events.build_change_log(prices, PRICES).groupBy("operation").count().collect()
    )
    assert operation_counts["insert"] - operation_counts["delete"] == current_count
    assert (
        events.compute_daily_churn(prices, PRICES)
        .orderBy(F.desc("load_date"))
        .first()
        .open_after
        == current_count
    )

    key_count = prices.filter(PRICES.has_days()).select(*PRICES.keys).distinct().count()
    assert (
        audit.find_gaps(prices, PRICES).count()
        == operation_counts["insert"] - key_count
    )


def test_valid_history_passes_all_audits(prices):
    assert audit.audit_rows(prices, PRICES, RUN_DATE).isEmpty()
    assert audit.find_overlaps(prices, PRICES).isEmpty()
    assert (
        audit.reconcile(prices, prices, PRICES, open_ends=[])
        .filter("not agrees")
        .isEmpty()
    )


def test_version_keys_are_unique_and_stable_after_rollback(prices):
    keys = to_multiset(number_versions(prices, PRICES).select("version_key"))
    rollback_keys = to_multiset(
        number_versions(maintenance.roll_back(prices, PRICES, DAYS[1]), PRICES).select(
            "version_key"
        )
    )
    assert len(keys) == prices.count()
    assert rollback_keys < keys
