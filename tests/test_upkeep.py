"""Tests for the side outputs and idempotency of the maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from dimledger import FAR_FUTURE, Table, load
from dimledger.plans import backlog, upkeep
from dimledger.retail.model import LEGACY_OPEN_END
from dimledger.sources.literals import create_local_df
from tests.helpers import (
    FIRST_BATCH,
    SECOND_BATCH,
    STAGING,
    STORES,
    to_multiset,
    history,
    october_date,
    staging,
    stored,
)


def test_interrupted_archive_resumes_without_data_loss_or_duplicates(
    spark, database, monkeypatch
):
    expired_rows = [
        ("A", "York", 1, None, date(2020, 5, 1), "N"),
        ("A", "York", 2, date(2020, 5, 2), date(2021, 12, 31), "N"),
    ]
    retained_rows = [
        ("A", "York", 3, date(2022, 1, 1), date(2022, 1, 1), "N"),
        ("B", "York", 1, None, None, "Y"),
    ]
    table = stored(spark, f"{database}.stores", expired_rows + retained_rows)
    archive = stored(spark, f"{database}.archive")

    def fail_publish(release):
        raise OSError("simulated crash")

    monkeypatch.setattr(table, "publish", fail_publish)
    with pytest.raises(OSError, match="simulated crash"):
        upkeep.archive_history(table, archive, STORES, date(2022, 1, 1))
    assert to_multiset(table) == to_multiset(expired_rows + retained_rows)

    upkeep.archive_history(
        Table.open(spark, table.name), archive, STORES, date(2022, 1, 1)
    )
    assert (to_multiset(table), to_multiset(archive)) == (
        to_multiset(retained_rows),
        to_multiset(expired_rows),
    )
    assert [folder[-4:] for folder in archive.latest().folders] == ["2020", "2021"]


def test_repair_accounts_for_every_row_and_makes_history_loadable(spark, database):
    overlapping = ("A", "York", 1, None, LEGACY_OPEN_END, "y")
    preferred = ("A", "York", 2, october_date(5), None, "N")
    conflicting = ("A", "York", 9, october_date(5), october_date(9), "N")
    null_key = (None, "York", 1, october_date(1), None, "Y")
    reversed_dates = ("A", "York", 1, october_date(5), october_date(1), "N")
    corrupt_df = history(
        spark,
        [
            overlapping,
            preferred,
            preferred,
            preferred,
            conflicting,
            conflicting,
            null_key,
            reversed_dates,
        ],
    )
    repair_args = (LEGACY_OPEN_END, ["value", "location"])

    repaired = upkeep.repair_history(
        corrupt_df, STORES, f"{database}.stores", f"{database}.dropped", *repair_args
    )
    expected_rows = [
        ("A", "York", 1, None, october_date(4), "N"),
        ("A", "York", 2, october_date(5), FAR_FUTURE, "Y"),
    ]
    assert to_multiset(repaired) == to_multiset(expected_rows)
    assert to_multiset(spark.table(f"{database}.dropped")) == to_multiset(
        [
            (*preferred, 2, "repeated"),
            (*conflicting, 2, "conflict"),
            (*null_key, 1, "null_key"),
            (*reversed_dates, 1, "reversed"),
        ]
    )

    repaired_again = upkeep.repair_history(
        repaired.read(),
        STORES,
        f"{database}.again",
        f"{database}.dropped",
        *repair_args,
    )
    assert to_multiset(repaired_again) == to_multiset(expected_rows)
    assert spark.table(f"{database}.dropped").isEmpty()
    assert load(
        staging(spark, FIRST_BATCH), repaired, STORES, october_date(26)
    ).accepted


def test_rollback_restores_history_and_returns_change_counts(spark, database):
    table = stored(spark, f"{database}.stores")
    load(staging(spark, FIRST_BATCH), table, STORES, october_date(26))
    rows_before = to_multiset(table)
    load(staging(spark, SECOND_BATCH[1:]), table, STORES, october_date(27), "full")
    assert upkeep.roll_back_history(table, STORES, october_date(26)).asDict() == {
        "removed": 3,
        "reopened": 4,
    }
    assert to_multiset(table) == rows_before
    assert tuple(upkeep.roll_back_history(table, STORES, october_date(26))) == (0, 0)


def test_compaction_writes_merged_versions_without_count_column(spark, database):
    intervals = [
        (None, october_date(1)),
        (october_date(2), october_date(3)),
        (october_date(4), october_date(3)),
        (october_date(5), None),
    ]
    table = stored(
        spark,
        f"{database}.stores",
        [("A", None, 1, start, end, "N") for start, end in intervals],
    )
    merged_rows = [
        ("A", None, 1, None, october_date(3), "N", 2),
        ("A", None, 1, october_date(5), None, "N", 1),
    ]
    assert to_multiset(upkeep.compact_history(table, STORES)) == to_multiset(
        merged_rows
    )
    assert to_multiset(table) == to_multiset(row[:-1] for row in merged_rows)


def test_upsert_quarantines_null_keys_and_conflicting_rows(spark, database):
    table = stored(spark, f"{database}.stores", [("A", "York", 1, None, None, "Y")])
    update = ("A", None, None, None, october_date(1), None)
    conflicting_rows = [("B", "York", value, None, None, "Y") for value in (1, 2)]
    null_key = (None, "York", 1, None, None, "Y")
    upkeep.upsert_versions(
        table,
        history(spark, [update, update, *conflicting_rows, null_key]),
        STORES,
        f"{database}.rejected",
    )
    assert to_multiset(spark.table(table.name)) == to_multiset([update])
    assert to_multiset(spark.table(f"{database}.rejected")) == to_multiset(
        [
            (*null_key, 1, "null_key"),
            *((*row, 1, "conflict") for row in conflicting_rows),
        ]
    )


def test_upsert_and_next_delta_load_do_not_rewrite_settled_partitions(spark, database):
    table = stored(spark, f"{database}.stores")
    for rows, day in ((FIRST_BATCH, 26), (SECOND_BATCH, 27)):
        load(staging(spark, rows), table, STORES, october_date(day), "full")
    versions = [
        ("A0001", "Hull", 1, october_date(26), None, "Y"),
        ("Z0001", "Hull", 1, None, october_date(2), "N"),
    ]
    merged_df = upkeep.upsert_versions(
        table, history(spark, versions), STORES, f"{database}.rejected"
    )
    assert to_multiset(merged_df.groupBy("merge_action").count()) == to_multiset(
        [("kept", 7), ("updated", 1), ("inserted", 1)]
    )

    settled_folders = {
        folder
        for release_number in (3, 4)
        for folder in table.release(release_number).folders
        if folder.endswith("settled")
    }
    assert (
        load(
            staging(spark, FIRST_BATCH[:1]), table, STORES, october_date(28)
        ).rows_inserted
        == 1
    )
    assert len(settled_folders) == 2 and settled_folders < set(table.latest().folders)


def test_add_tracked_column_backfills_once_without_creating_versions(spark, database):
    closed = ("A", "York", 1, None, october_date(1), "N")
    current = ("A", "York", 2, october_date(2), None, "Y")
    table = upkeep.save_history(
        history(spark, [closed, current]), f"{database}.stores", STORES
    )
    (settled_folder,) = [
        folder for folder in table.latest().folders if folder.endswith("settled")
    ]
    kiosk_df, mall_df = (
        create_local_df(spark, [(*current[:3], kind)], f"{STAGING}, kind string")
        for kind in ("kiosk", "mall")
    )
    with pytest.raises(ValueError, match="several values"):
        upkeep.add_tracked_column(
            table, StructField("kind", StringType()), kiosk_df.union(mall_df), STORES
        )
    for backfill_df in (kiosk_df, mall_df):
        upkeep.add_tracked_column(
            table, StructField("kind", StringType()), backfill_df, STORES
        )
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(*closed, None), (*current, "kiosk")]
    )
    assert settled_folder in table.latest().folders
    assert [
        load(df, table, STORES, october_date(3)).rows_inserted
        for df in (kiosk_df, mall_df)
    ] == [0, 1]


def test_add_placeholders_is_idempotent(spark, database):
    closed = ("A", "York", 1, october_date(1), october_date(2), "N")
    table = stored(spark, f"{database}.stores", [closed])
    sales = [
        ("A", october_date(9)),
        ("a", october_date(9)),
        ("a", october_date(5)),
        ("B", None),
        (None, october_date(9)),
    ]
    facts_df = create_local_df(spark, sales, "store_id string, day date")
    assert [
        upkeep.add_placeholders(table, facts_df, STORES, F.col("day")) for _ in range(2)
    ] == [1, 0]
    assert to_multiset(table) == to_multiset(
        [closed, ("a", None, None, october_date(5), FAR_FUTURE, "Y")]
    )


def test_validated_batches_load_in_run_order_across_restarts(spark, database):
    schema = f"run_id bigint, {STAGING}"
    rejected_rows = [(1, "B", "York", 1), (1, "B", "York", 2), (2, None, "York", 1)]
    source_df = create_local_df(
        spark,
        [(1, "A", "York", 1), (1, "A", "York", 1), (2, "A", "York", 2), *rejected_rows],
        schema,
    )
    batches = stored(spark, f"{database}.batches", schema=schema)
    table = stored(spark, f"{database}.stores")
    quarantine = stored(
        spark, f"{database}.rejected", schema=f"{schema}, verdict string"
    )
    backlog.screen_batches(source_df, STORES, batches, quarantine)
    assert to_multiset(quarantine) == to_multiset(
        (*row, "conflict" if row[1] else "null_key") for row in rejected_rows
    )

    runs_df = create_local_df(
        spark,
        [(2, october_date(2), "delta"), (1, october_date(1), "delta")],
        "run_id bigint, run_date date, refresh_type string",
    )
    assert [
        backlog.apply_pending_runs(runs_df, batches, table, STORES, stop_after=1)
        for _ in range(3)
    ] == [1, 1, 0]
    assert to_multiset(table) == to_multiset(
        [
            ("A", "York", 1, october_date(1), october_date(1), "N"),
            ("A", "York", 2, october_date(2), FAR_FUTURE, "Y"),
        ]
    )
