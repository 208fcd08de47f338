"""Tests for streaming jobs with redeliveries across micro-batches and a simulated crash before each publish step."""

import gzip
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dimledger import FAR_FUTURE, Stage, Table
from dimledger.operators.feed import select_keyed_messages
from dimledger.operators.timeline import valid_spans
from dimledger.plans.backlog import read_run_log, store_batches
from dimledger.plans.staging import QUARANTINE_SCHEMA
from dimledger.retail.model import (
    FEED,
    FEED_SCHEMA,
    RECEIPT_SCHEMA,
    RECEIPTS,
    RUN_SCHEMA,
    STAGING_SCHEMA,
)
from dimledger.sources.literals import create_local_df
from dimledger.sources.tables import WriteOffset, label_of, tier_of
from dimledger.streaming import facts, feed, loads
from dimledger.streaming.sink import run_available_now, compact_tiers, for_each_batch
from dimledger.streaming.state import BatchStateShards, ProcessedIdStore
from tests.helpers import STAGING, STORES, to_multiset, history, october_date, stored


def at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2022, 10, day, hour, minute)


def message(
    feed_id: int,
    store_id: str | None,
    value: int,
    received_at: datetime,
    changed_at: datetime | None = None,
):
    return feed_id, store_id, "York", value, changed_at, received_at


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that is incremented on every row read."""
    reads = df.sparkSession.sparkContext.accumulator(0)
    counted_rdd = df.rdd.map(lambda row: reads.add(1) or row)
    return df.sparkSession.createDataFrame(counted_rdd, df.schema), reads


def make_batch_df(spark, messages):
    return create_local_df(spark, messages, FEED_SCHEMA.toDDL())


@pytest.fixture
def by_hand(spark, monkeypatch):
    """Return a stub stream and patch feed jobs to return their batch handler, so tests can call it directly."""
    monkeypatch.setattr(
        feed,
        "for_each_batch",
        lambda stream, checkpoint, handler, appends_to=(): handler,
    )
    return make_batch_df(spark, [])


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def drain_with_crashes(monkeypatch):
    """Run a job to completion, crashing and restarting it whenever it attempts a second publish."""
    original_publish = Table.publish

    def run(writer) -> None:
        for _ in range(10):
            publish_counter = count()

            def publish_once(table, release, publish_counter=publish_counter):
                if next(publish_counter):
                    raise OSError("simulated crash")
                original_publish(table, release)

            with monkeypatch.context() as patch:
                patch.setattr(Table, "publish", publish_once)
                try:
                    return run_available_now(writer)
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
        pytest.fail("the job makes no progress")

    return run


@pytest.fixture
def deliver(spark, tmp_path, drain_with_crashes):
    def run(build_writer, schema, *batches) -> None:
        input_dir = str(tmp_path / "inbox")
        for rows in batches:
            create_local_df(spark, rows, schema.toDDL()).write.mode("append").parquet(
                input_dir
            )
            drain_with_crashes(
                build_writer(spark.readStream.schema(schema).parquet(input_dir))
            )

    return run


def test_late_message_does_not_overwrite_newer_state(
    spark, database, checkpoint, deliver
):
    staging = Table.create(spark, f"{database}.latest", FEED_SCHEMA)
    newer = message(1, "A", 1, at(27, 9), at(27, 9))
    undated = message(2, "B", 1, at(27, 9))
    late = message(3, "A", 2, at(28, 9), at(1, 9))
    dated = message(0, "B", 2, at(28, 9), at(1, 9))
    deliver(
        lambda stream: feed.upsert_latest_states(stream, FEED, staging, checkpoint),
        FEED_SCHEMA,
        [newer, undated],
        [late, dated, undated, message(4, None, 1, at(28, 9))],
    )
    assert to_multiset(staging) == to_multiset([newer, dated])


def test_same_day_revert_in_later_batch_creates_no_version(
    spark, database, checkpoint, deliver
):
    unchanged = ("A", "York", 1, october_date(1), None, None)
    table = stored(spark, f"{database}.stores", [unchanged])
    early = message(2, "B", 1, at(27, 9))
    deliver(
        lambda stream: feed.stream_feed_to_history(
            stream, FEED, table, STORES, checkpoint
        ),
        FEED_SCHEMA,
        [message(1, "A", 2, at(27, 9)), early],
        [
            message(3, "A", 1, at(27, 10)),
            message(4, "B", 2, at(27, 10)),
            message(5, "B", 3, at(28, 9)),
        ],
        [early],
    )
    assert to_multiset(table) == to_multiset(
        [unchanged, ("B", "York", 2, october_date(27), FAR_FUTURE, "Y")]
    )
    feed.flush_pending_day(table, STORES)
    assert to_multiset(table) == to_multiset(
        [
            unchanged,
            ("B", "York", 2, october_date(27), october_date(27), "N"),
            ("B", "York", 3, october_date(28), FAR_FUTURE, "Y"),
        ]
    )


def test_messages_for_loaded_or_rejected_days_are_quarantined_once(
    spark, database, checkpoint, deliver
):
    table = stored(
        spark, f"{database}.stores", [("A", "York", 1, october_date(27), None, "Y")]
    )
    backdated = message(1, "A", 5, at(26, 9))
    on_time = message(2, "B", 1, at(27, 9))
    after_midnight = message(4, "C", 1, at(28, 0, 1))
    late = message(3, "D", 1, at(27, 23, 59))
    deliver(
        lambda stream: feed.stream_feed_to_history(
            stream, FEED, table, STORES, checkpoint
        ),
        FEED_SCHEMA,
        [backdated, on_time, after_midnight],
        [late, late, on_time],
        [late],
    )
    feed.flush_pending_day(table, STORES)
    assert to_multiset(table.read().select("store_id")) == to_multiset("ABC")
    assert to_multiset(spark.table(f"{table.name}_late").drop("reason")) == to_multiset(
        [backdated, late]
    )


def test_finds_pending_day_without_scan_and_late_messages_in_one_scan(
    spark, database, checkpoint, by_hand
):
    table = stored(spark, f"{database}.stores")
    process_batch = feed.stream_feed_to_history(
        by_hand, FEED, table, STORES, checkpoint
    )
    pending_table = Table(spark, f"{table.name}_waiting")
    first = message(1, "A", 1, at(26, 9))
    second = message(2, "A", None, at(27, 9))
    null_timestamp = message(3, "B", 1, None)
    late = message(4, "C", 1, at(26, 10))
    counted_df, reads = with_read_counter(make_batch_df(spark, [first, late, late]))
    for batch_id, batch_df in enumerate(
        [
            *(
                make_batch_df(spark, messages)
                for messages in ([null_timestamp], [first, second], [])
            ),
            counted_df,
        ]
    ):
        process_batch(batch_df, WriteOffset("feed", batch_id))
    assert to_multiset(spark.table(f"{table.name}_late").drop("reason")) == to_multiset(
        [late]
    )
    labels = list(map(label_of, pending_table.latest().folders))

    pending_table.rewrite(lambda df: df)
    feed.flush_pending_day(table, STORES)
    assert to_multiset(table) == to_multiset(
        [
            ("A", "York", 1, october_date(26), october_date(26), "N"),
            ("A", "York", None, october_date(27), FAR_FUTURE, "Y"),
        ]
    )
    assert labels == ["2022-10-27"] and reads.value <= 4 * 3


def test_quarantines_out_of_order_messages_but_not_redeliveries(
    spark, database, checkpoint, deliver
):
    changes = stored(spark, f"{database}.changes", schema="feed_id bigint")
    first, out_of_order, last = (message(i, "A", i, at(27, i)) for i in (1, 2, 3))
    deliver(
        lambda stream: feed.append_state_changes(stream, FEED, changes, checkpoint),
        FEED_SCHEMA,
        [first, last],
        [first, out_of_order, out_of_order, last],
    )
    assert to_multiset(changes) == to_multiset([(1,), (3,)])
    assert to_multiset(
        spark.table(f"{changes.name}_late").select("feed_id")
    ) == to_multiset([(2,)])


def test_detects_out_of_order_messages_in_one_scan(
    spark, database, checkpoint, by_hand
):
    changes = stored(
        spark,
        f"{database}.changes",
        schema="feed_id bigint, is_first boolean, old_value bigint",
    )
    process_batch = feed.append_state_changes(by_hand, FEED, changes, checkpoint)
    first, out_of_order, last, newer = (
        message(i, "A", i, at(27, i)) for i in (1, 2, 3, 4)
    )
    messages_with_nulls = [
        message(5, None, 1, at(27, 1)),
        message(6, "B", None, at(27, 1)),
        message(7, "C", 1, None),
    ]
    initial_df, initial_reads = with_read_counter(
        make_batch_df(spark, [first, last, last])
    )
    mixed_df, mixed_reads = with_read_counter(
        make_batch_df(
            spark,
            [first, out_of_order, out_of_order, newer, newer, *messages_with_nulls],
        )
    )
    for batch_id, batch_df in enumerate(
        [initial_df, make_batch_df(spark, []), mixed_df]
    ):
        process_batch(
            select_keyed_messages(batch_df, FEED), WriteOffset("feed", batch_id)
        )

    assert to_multiset(changes) == to_multiset(
        [
            (1, True, None),
            (3, False, 1),
            (4, False, 3),
            (6, True, None),
            (7, True, None),
        ]
    )
    assert to_multiset(
        spark.table(f"{changes.name}_late").select("feed_id")
    ) == to_multiset([(2,)])
    assert initial_reads.value <= 3 * 3 and mixed_reads.value <= 4 * 8


def test_routes_each_message_exactly_once(spark, database, checkpoint, deliver):
    stores_df = history(
        spark, [("A", "York", 1, october_date(20), october_date(21), "N")]
    )
    schema = "feed_id bigint, open_date date, route string"
    loadable, quarantine = (
        stored(spark, f"{database}.{name}", schema=schema)
        for name in ("loadable", "rejected")
    )
    effective_days = [
        ("A", 19),
        ("A", 25),
        ("A", 24),
        ("A", 25),
        ("A", None),
        (None, 1),
        ("a", 1),
    ]
    messages = [
        message(i, store_id, 1, at(27, 9), day and at(day, 9))
        for i, (store_id, day) in enumerate(effective_days)
    ]
    deliver(
        lambda stream: feed.route_by_lateness(
            stream, FEED, stores_df, STORES, loadable, quarantine, checkpoint
        ),
        FEED_SCHEMA,
        messages[:2],
        messages,
    )
    assert to_multiset(loadable) == to_multiset(
        [
            (1, october_date(20), "load"),
            (3, october_date(25), "load"),
            (6, None, "load"),
        ]
    )
    assert to_multiset(quarantine) == to_multiset(
        [
            (0, october_date(20), "late"),
            (2, october_date(25), "late"),
            (4, october_date(25), "undated"),
            (5, None, "null_key"),
        ]
    )


def test_routing_logs_counts_per_route_with_bounded_input_scans(
    spark, database, checkpoint, by_hand, caplog
):
    caplog.set_level(logging.INFO, feed.log.name)
    stores_df, history_reads = with_read_counter(
        history(
            spark,
            [(key, "York", 1, october_date(20), None, "Y") for key in ("A", None)],
        )
    )
    schema = "feed_id bigint, open_date date, route string"
    loadable, quarantine = (
        stored(spark, f"{database}.{name}", schema=schema)
        for name in ("loadable", "rejected")
    )
    process_batch = feed.route_by_lateness(
        by_hand, FEED, stores_df, STORES, loadable, quarantine, checkpoint
    )
    effective_days = [("A", 25), ("A", 24), ("A", None), (None, 1), ("B", 1)]
    messages = [
        message(i, store_id, 1, at(27, 9), day and at(day, 9))
        for i, (store_id, day) in enumerate(effective_days)
    ]
    reused_id = message(0, "B", 2, at(27, 8), at(26, 9))
    counted_df, batch_reads = with_read_counter(
        make_batch_df(spark, [*messages, *messages, reused_id])
    )
    for batch_id, batch_df in enumerate(
        [make_batch_df(spark, messages[:1]), make_batch_df(spark, []), counted_df]
    ):
        process_batch(batch_df, WriteOffset("feed", batch_id))

    assert to_multiset(loadable) == to_multiset(
        [(0, october_date(20), "load"), (4, None, "load")]
    )
    assert to_multiset(quarantine) == to_multiset(
        [
            (1, october_date(25), "late"),
            (2, october_date(25), "undated"),
            (3, None, "null_key"),
        ]
    )
    logged_counts = [
        record.args[1] for record in caplog.records if record.name == feed.log.name
    ]
    assert logged_counts == [
        {"load": 1},
        {},
        {"load": 1, "late": 1, "undated": 1, "null_key": 1},
    ]
    assert history_reads.value <= 2 * 2 and batch_reads.value <= 3 * 11


def test_selects_and_sizes_shards_in_one_batch_scan(spark, database):
    table = stored(spark, f"{database}.numbers", [(-1,)], "id bigint")
    batch_df, reads = with_read_counter(spark.range(2000))
    BatchStateShards(table, batch_df, ["id"]).rewrite(
        lambda df: df.union(spark.range(2000)), WriteOffset("ids", 0)
    )
    assert len(table.latest().folders) == 4
    table.append(spark.range(2000, 8000))
    BatchStateShards(table, spark.range(100), ["id"]).rewrite(
        lambda df: df, WriteOffset("ids", 1)
    )
    assert (len(table.latest().folders), table.read().count(), reads.value) == (
        8,
        8001,
        2000,
    )


def test_upsert_rewrites_only_shards_for_batch_keys(
    spark, database, checkpoint, deliver, opened_folders
):
    def build_writer(stream):
        return feed.upsert_latest_states(stream, FEED, staging, checkpoint)

    staging = Table.create(spark, f"{database}.latest", FEED_SCHEMA)
    messages = [message(i, f"S{i}", 1, at(1, 9)) for i in range(7000)]
    deliver(build_writer, FEED_SCHEMA, messages)
    folders_before = set(staging.latest().folders)
    deliver(
        build_writer, FEED_SCHEMA, [messages[0], message(7000, "new", 1, at(27, 9))]
    )
    assert len(folders_before) == 8 and len(opened_folders) <= 2
    assert folders_before - set(staging.latest().folders) == opened_folders
    assert staging.read().count() == 7001


def test_monitor_rewrites_only_date_partitions_in_batch(
    spark, database, checkpoint, deliver, opened_folders
):
    def build_writer(stream):
        return feed.monitor_feed(stream, FEED, hourly_metrics, checkpoint)

    hourly_metrics = stored(
        spark,
        f"{database}.hourly",
        schema="hour_start timestamp_ntz, deliveries bigint",
    )
    messages = [message(day, "A", 1, at(day, 9)) for day in range(1, 7)]
    deliver(build_writer, FEED_SCHEMA, messages[:-1])
    folders_before = set(hourly_metrics.latest().folders)
    opened_folders.clear()
    deliver(build_writer, FEED_SCHEMA, [messages[0], messages[-1]])
    assert len({folder.rpartition("=")[2] for folder in opened_folders}) == 2
    assert len(folders_before & set(hourly_metrics.latest().folders)) == 4


def test_id_store_compacts_folders_and_prunes_lookup_for_old_duplicate(
    spark, database, monkeypatch
):
    monkeypatch.setattr("dimledger.streaming.sink.FOLDERS_PER_TIER", 2)
    id_store = ProcessedIdStore(
        stored(spark, f"{database}.output"), spark.range(0), "id"
    )
    for start_id in range(0, 100_000, 20_000):
        id_store.add(
            spark.range(start_id, start_id + 20_000), WriteOffset("ids", start_id)
        )
    assert len(Table(spark, f"{database}.output_seen").latest().folders) == 2
    batch_df = create_local_df(spark, [(3,), (99_999,), (100_000,)], "id bigint")
    assert to_multiset(id_store.near(batch_df)) == to_multiset([(3,), (99_999,)])
    assert to_multiset(id_store.unseen(batch_df)) == to_multiset([(100_000,)])


def test_id_store_looks_up_sparse_ids_in_one_scan(spark, database):
    id_store = ProcessedIdStore(
        stored(spark, f"{database}.output"), spark.range(0), "id"
    )
    duplicates = [(-(2**63),), (-5,), (2**63 - 1,)]
    id_store.add(
        create_local_df(spark, [*duplicates, (-(10**15),), (10**15,)], "id bigint"),
        WriteOffset("ids", 0),
    )
    batch_rows = [(None,), *((10**9 + i**2,) for i in range(50_000)), *duplicates]
    batch_df, reads = with_read_counter(create_local_df(spark, batch_rows, "id bigint"))
    assert to_multiset(id_store.near(batch_df)) == to_multiset(duplicates)
    assert reads.value < 2 * len(batch_rows)
    assert id_store.near(spark.range(0)).isEmpty()


def test_compacts_appended_batches_by_label_without_duplicates_after_crashes(
    spark, database, checkpoint, deliver, monkeypatch
):
    def build_writer(stream):
        return for_each_batch(
            stream,
            checkpoint,
            lambda batch_df, offset: table.append(batch_df, F.col("id") % 2, offset),
            [table],
        )

    monkeypatch.setattr("dimledger.streaming.sink.FOLDERS_PER_TIER", 2)
    table = stored(spark, f"{database}.numbers", schema="id bigint")
    deliver(
        build_writer,
        table.latest().schema,
        [(0,), (1,)],
        [(2,)],
        [(4,), (3,)],
        [(6,), (5,)],
    )
    folders = table.latest().folders
    assert sorted((label_of(folder), tier_of(folder)) for folder in folders) == [
        ("0", 2),
        ("1", 0),
        ("1", 1),
    ]
    assert to_multiset(table.read_parts()) == to_multiset(
        (i, str(i % 2)) for i in range(7)
    )
    assert to_multiset(spark.table(table.name)) == to_multiset(spark.range(7))


def test_compacting_clone_preserves_source_rows(spark, database, monkeypatch):
    monkeypatch.setattr("dimledger.streaming.sink.FOLDERS_PER_TIER", 2)
    spark.range(1).write.saveAsTable(f"{database}.origin")
    clone = Table.clone(spark, f"{database}.clone", f"{database}.origin")
    for i in (1, 2):
        clone.append(spark.range(i, i + 1))
    compact_tiers(clone)
    assert len(clone.latest().folders) == 1 and to_multiset(
        spark.table(clone.name)
    ) == to_multiset(spark.range(3))


def test_change_detection_preserves_per_key_state_across_restarts(
    spark, database, checkpoint, deliver
):
    changes = stored(
        spark,
        f"{database}.changes",
        schema="feed_id bigint, is_first boolean, old_value bigint",
    )
    values = [1, 1, 2, 2, 1, 1]
    messages = [message(i, "A", value, at(27, 9)) for i, value in enumerate(values)]
    deliver(
        lambda stream: feed.append_state_changes(stream, FEED, changes, checkpoint),
        FEED_SCHEMA,
        messages[:3] * 2,
        [messages[0], *messages[2:5], message(9, "B", 1, at(27, 8))],
        messages,
    )
    assert to_multiset(changes) == to_multiset(
        [(0, True, None), (2, False, 1), (4, False, 2), (9, True, None)]
    )


def test_monitor_counts_redelivery_in_original_hour(
    spark, database, checkpoint, deliver
):
    hourly_metrics = stored(
        spark,
        f"{database}.hourly",
        schema="hour_start timestamp_ntz, deliveries bigint, messages bigint, late bigint",
    )
    late = message(1, "A", 1, at(27, 9, 59), at(27, 8, 58))
    on_time = message(2, "A", 1, at(27, 10), at(27, 9))
    deliver(
        lambda stream: feed.monitor_feed(stream, FEED, hourly_metrics, checkpoint),
        FEED_SCHEMA,
        [late, on_time],
        [message(3, "A", 1, at(29, 0))],
        [late],
    )
    assert to_multiset(hourly_metrics) == to_multiset(
        [(at(27, 9), 2, 1, 1), (at(27, 10), 1, 1, 0), (at(29, 0), 1, 1, 0)]
    )


def test_monthly_totals_deduplicate_receipts_and_retain_unmatched(
    spark, database, checkpoint, deliver
):
    stores_df = history(
        spark,
        [
            ("A", "York", 1, None, october_date(9), "N"),
            ("A", "Leeds", 1, october_date(20), None, "Y"),
        ],
    )
    schema = "month string, location string, facts bigint, total decimal(22,2)"
    totals = stored(spark, f"{database}.totals", schema=schema)
    unmatched = Table.create(spark, f"{database}.unmatched", RECEIPT_SCHEMA)
    receipts = [(day, "A", at(day, 12), Decimal(day)) for day in (1, 9, 10, 20)]
    deliver(
        lambda stream: facts.maintain_monthly_totals(
            stream,
            RECEIPTS,
            valid_spans(stores_df, STORES, ["location"]),
            ["location"],
            totals,
            unmatched,
            checkpoint,
        ),
        RECEIPT_SCHEMA,
        receipts[1:] * 2,
        receipts,
    )
    assert to_multiset(totals) == to_multiset(
        [("2022-10", "York", 2, 10), ("2022-10", "Leeds", 1, 20)]
    )
    assert to_multiset(unmatched) == to_multiset(receipts[2:3])


def test_interrupted_or_repeated_retry_recovers_each_receipt_once(
    spark, database, checkpoint, deliver, monkeypatch
):
    stores = stored(spark, f"{database}.stores", [("A", "York", 1, None, None, "Y")])
    matched = stored(
        spark, f"{database}.matched", schema="receipt_id bigint, location string"
    )
    unmatched = Table.create(spark, f"{database}.held", RECEIPT_SCHEMA)
    matcher = facts.FactMatcher(
        RECEIPTS, stores, STORES, ["location"], matched, unmatched
    )
    receipts = [
        (receipt_id, store_id, at(27, 9), None)
        for receipt_id, store_id in enumerate("ABC")
    ]
    deliver(
        lambda stream: matcher.match_arriving(stream, ["sold_at"], checkpoint),
        RECEIPT_SCHEMA,
        [*receipts, (1, "A", at(27, 10), None)],
        [(2, "A", at(27, 8), None)],
    )
    stores.rewrite(
        lambda _: history(
            spark, [(store_id, "Hull", 1, None, None, "Y") for store_id in "AB"]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(unmatched, "publish", None)
        matcher.retry_held()
    assert [matcher.retry_held() for _ in range(2)] == [0, 0]
    assert to_multiset(
        matcher.read().select("receipt_id", "status", "location")
    ) == to_multiset(
        [(0, "matched", "York"), (1, "recovered", "Hull"), (2, "held", None)]
    )


def test_late_run_is_logged_as_rejected_once(spark, database, checkpoint, deliver):
    batches = stored(spark, f"{database}.batches", schema=f"run_id bigint, {STAGING}")
    table = stored(spark, f"{database}.stores")
    first, late, last = (
        (run_id, october_date(run_id), "delta") for run_id in (1, 2, 3)
    )
    deliver(
        lambda stream: loads.apply_arriving_runs(
            stream, batches, table, STORES, checkpoint
        ),
        RUN_SCHEMA,
        [first, last],
        [late, first],
        [late],
    )
    assert to_multiset(
        read_run_log(table).select("run_id", "return_code")
    ) == to_multiset([(1, 0), (2, -1), (3, 0)])
    assert (
        read_run_log(table).filter("run_id = 2").first().message.startswith("late_run")
    )


def test_stream_logs_each_run_once_and_continues_after_rejection(
    spark, database, checkpoint, deliver
):
    schema = f"run_id bigint, {STAGING}"
    batches = stored(spark, f"{database}.batches", schema=schema)
    table = stored(spark, f"{database}.stores")
    store_batches(
        create_local_df(spark, [(1, "A", "York", 1), (2, None, "York", 1)], schema),
        batches,
    )
    runs = [
        (1, october_date(1), "delta"),
        (2, october_date(2), "full"),
        (3, october_date(3), "full"),
    ]
    deliver(
        lambda stream: loads.apply_arriving_runs(
            stream, batches, table, STORES, checkpoint
        ),
        RUN_SCHEMA,
        runs[:2],
        runs,
    )
    assert to_multiset(table) == to_multiset(
        [("A", "York", 1, october_date(1), october_date(2), "N")]
    )
    assert to_multiset(
        read_run_log(table).select(
            "run_id", "run_date", "return_code", "rows_inserted", "rows_updated"
        )
    ) == to_multiset(
        [
            (1, october_date(1), 0, 1, 0),
            (2, october_date(2), -1, 0, 0),
            (3, october_date(3), 0, 0, 1),
        ]
    )
    assert "source_null_key" in read_run_log(table).filter("run_id = 2").first().message


def test_ingests_each_file_once_when_filename_contains_glob_characters(
    spark, database, tmp_path, checkpoint, drain_with_crashes
):
    (tmp_path / "stage").mkdir()
    stage = Stage(spark, str(tmp_path / "stage"))
    staging = stored(
        spark, f"{database}.staging", schema=f"file_name string, {STAGING}"
    )
    quarantine = Table.create(spark, f"{database}.rejected", QUARANTINE_SCHEMA)

    # Synthetic test files, each with one malformed line.
    file_names = ["a.csv.gz", "b.csv.gz", "b[1].csv.gz"]
    for file_batch in (file_names[:1], file_names[1:]):
        for name in file_batch:
            (tmp_path / "stage" / name).write_bytes(
                gzip.compress(b"header\nA,York,1\nA,York,1\nA,York,x\n")
            )
        drain_with_crashes(
            loads.ingest_arriving_files(
                stage, STAGING_SCHEMA, staging, quarantine, checkpoint
            )
        )
    assert to_multiset(staging) == to_multiset(
        [(name, "A", "York", 1) for name in file_names] * 2
    )
    assert to_multiset(quarantine) == to_multiset(
        (name, 4, "A,York,x", "bad_value") for name in file_names
    )


def test_new_checkpoint_at_same_path_is_not_treated_as_replay(
    spark, database, tmp_path, checkpoint
):
    table = stored(spark, f"{database}.numbers", schema="id bigint")
    for i in (1, 2):
        spark.range(i).write.parquet(str(tmp_path / f"inbox{i}"))
        stream = spark.readStream.schema("id bigint").parquet(
            str(tmp_path / f"inbox{i}")
        )
        run_available_now(
            for_each_batch(
                stream,
                checkpoint,
                lambda batch_df, offset: table.append(batch_df, mark=offset),
            )
        )
        (tmp_path / "checkpoint").rename(tmp_path / f"checkpoint{i}")
    assert to_multiset(table) == to_multiset([(0,), (0,), (1,)])


def test_streaming_loads_are_atomic_for_reader_in_another_session(
    spark, database, tmp_path, checkpoint
):
    store_ids = [f"S{i}" for i in range(50)]
    days = range(2, 7)
    table = stored(
        spark,
        f"{database}.stores",
        [(store_id, "York", 1, october_date(1), None, "Y") for store_id in store_ids],
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stream_daily_batches() -> None:
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(
            str(input_dir), recursiveFileLookup=True
        )
        query = feed.stream_feed_to_history(
            stream, FEED, table, STORES, checkpoint
        ).start()
        try:
            for day in days:
                messages = [
                    message(100 * day + i, store_id, day, at(day, 9))
                    for i, store_id in enumerate(store_ids)
                ]
                create_local_df(spark, messages, FEED_SCHEMA.toDDL()).write.parquet(
                    str(tmp_path / f"day{day}")
                )
                (tmp_path / f"day{day}").rename(input_dir / f"day{day}")
                query.processAllAvailable()
        finally:
            query.stop()

    reader_session, snapshots = spark.newSession(), []
    with ThreadPoolExecutor(1) as pool:
        writer_future, finished = pool.submit(stream_daily_batches), False
        while not finished:
            finished = writer_future.done()
            snapshots.append(
                to_multiset(
                    reader_session.table(table.name).select("value", "active_flag")
                )
            )
        writer_future.result()

    valid_snapshots = [
        to_multiset(
            [(day, "N") for day in range(1, last_day)] * 50 + [(last_day, "Y")] * 50
        )
        for last_day in range(1, days[-1])
    ]
    assert all(snapshot in valid_snapshots for snapshot in snapshots)
    assert snapshots[-1] == valid_snapshots[-1]
