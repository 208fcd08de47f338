"""Streaming jobs that consume a change feed.

State is stored in published tables rather than per-key streaming state, so a hot key that produces a
third of the feed is still processed by many tasks. Late messages are never dropped: those a job can
no longer apply are written to a side table named `<output>_late`.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dimledger.functions.columns import all_not_null, column, columns
from dimledger.functions.days import date_literal
from dimledger.operators.backfill import get_daily_states
from dimledger.operators.feed import (
    ROUTES,
    FeedSpec,
    select_keyed_messages,
    aggregate_hourly_faults,
    get_latest_states,
    flag_message_faults,
    get_open_dates,
    detect_changes,
    route_messages,
)
from dimledger.operators.screening import LOAD
from dimledger.operators.structure import validate_schema
from dimledger.plans.load import RunReport, load_daily_states
from dimledger.sources.folders import materialize, scratch_folder
from dimledger.sources.tables import DEFAULT_LABEL, WriteOffset, Table, label_of
from dimledger.spec import HistorySpec
from dimledger.streaming.sink import for_each_batch
from dimledger.streaming.state import (
    BatchStateShards,
    ProcessedIdStore,
    LateMessageStore,
)

log = logging.getLogger(__name__)


def upsert_latest_states(
    messages_df: DataFrame, feed: FeedSpec, staging: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert each key's latest message into `staging`. Late messages are accepted but never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        def upsert(existing_df: DataFrame) -> DataFrame:
            return get_latest_states(
                existing_df.unionByName(batch_df.select(*columns(existing_df.columns))),
                feed,
            )

        BatchStateShards(staging, batch_df, feed.keys).rewrite(upsert, mark)

    return for_each_batch(
        messages_df.filter(all_not_null(feed.keys)), checkpoint, process_batch
    )


def stream_feed_to_history(
    messages_df: DataFrame,
    feed: FeedSpec,
    history: Table,
    spec: HistorySpec,
    checkpoint: str,
) -> DataStreamWriter:
    """Load the last message per key and arrival date into the history.

    A day is loaded once a later one has begun, so a change reverted on the same day creates no version.
    Until then its states are buffered in a side table; `flush_pending_day` loads them early. New messages
    for a closed day, and the states of a day that the history rejects, go to the late-message table.
    """
    validate_schema(
        messages_df.select(*columns([*feed.keys, *feed.tracked])).schema,
        history.latest().schema,
        spec,
    )
    pending = Table.create(
        history.spark,
        _pending_table_name(history),
        _states_by_arrival(messages_df, feed, spec).schema,
    )
    processed_ids = ProcessedIdStore(history, messages_df, feed.message_id)
    late = LateMessageStore(history, messages_df.schema)
    state_day = column(spec.start)
    arrival_day = F.to_date(column(feed.received_at))
    max_arrival_day = F.max(F.when(all_not_null(spec.keys), arrival_day))

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        if not pending.latest().has(mark):
            pending_day = _latest_pending_day(pending, spec)
            is_late = F.coalesce(arrival_day < pending_day, F.lit(False))
            has_late_rows, next_pending_day = batch_df.agg(
                F.bool_or(is_late), F.greatest(max_arrival_day, pending_day)
            ).first()
            with scratch_folder(history.spark, "overdue-messages") as temp_dir:
                late_df = (
                    materialize(batch_df.filter(is_late), temp_dir)
                    if has_late_rows
                    else batch_df.limit(0)
                )
                late.keep(
                    processed_ids.unseen(late_df),
                    "its day of arrival is already loaded",
                )

            def merge_pending(pending_df: DataFrame) -> DataFrame:
                return _states_by_arrival(
                    pending_df.drop(spec.start).unionByName(batch_df).filter(~is_late),
                    feed,
                    spec,
                )

            pending.rewrite(merge_pending, date_literal(next_pending_day), mark)
        if not history.latest().has(mark):
            _load_states(
                pending.read().filter(state_day < _latest_pending_day(pending, spec)),
                history,
                spec,
                late,
                mark,
            )
        processed_ids.add(batch_df, mark)

    return for_each_batch(
        messages_df.filter(all_not_null(feed.keys)), checkpoint, process_batch
    )


def flush_pending_day(history: Table, spec: HistorySpec) -> RunReport:
    """Load the day still buffered by `stream_feed_to_history`, for example after the feed has ended."""
    pending = Table(history.spark, _pending_table_name(history))
    states_df = pending.read()
    late = LateMessageStore(history, states_df.drop(spec.start).schema)
    return _load_states(
        states_df.filter(column(spec.start) == _latest_pending_day(pending, spec)),
        history,
        spec,
        late,
    )


def _load_states(
    states_df: DataFrame,
    history: Table,
    spec: HistorySpec,
    late: LateMessageStore,
    mark: WriteOffset | None = None,
) -> RunReport:
    def store_rejected(is_rejected: Column, reason: str) -> None:
        late.keep(states_df.filter(is_rejected), reason)

    business_cols = spec.business(history.latest().schema.names)
    return load_daily_states(
        states_df.select(*columns([*business_cols, spec.start])),
        history,
        spec,
        store_rejected,
        mark,
    )


def _latest_pending_day(pending: Table, spec: HistorySpec) -> Column:
    """Return the latest pending date from the folder labels, scanning the rows only if a date label is missing."""
    labels = set(map(label_of, pending.latest().folders))
    if DEFAULT_LABEL in labels:
        return date_literal(pending.read().agg(F.max(column(spec.start))).first()[0])
    return date_literal(max(map(date.fromisoformat, labels), default=None))


def _pending_table_name(history: Table) -> str:
    return f"{history.name}_waiting"


def _states_by_arrival(
    messages_df: DataFrame, feed: FeedSpec, spec: HistorySpec
) -> DataFrame:
    return get_daily_states(messages_df, spec, feed.received_at, [feed.message_id])


def append_state_changes(
    messages_df: DataFrame, feed: FeedSpec, changes: Table, checkpoint: str
) -> DataStreamWriter:
    """Append the messages that change their key's state to `changes`.

    A state table stores the last message per key. It is committed after the output, so a replayed
    batch is compared against the same state as before. New messages that arrive out of order for
    their key go to the late-message table.
    """
    keyed_df = select_keyed_messages(messages_df, feed)
    state_table = Table.create(
        changes.spark, f"{changes.name}_last_seen", keyed_df.schema
    )
    processed_ids = ProcessedIdStore(changes, keyed_df, feed.message_id)
    late = LateMessageStore(changes, keyed_df.schema)

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        if not state_table.latest().has(mark):
            shards = BatchStateShards(state_table, batch_df, feed.keys)
            with scratch_folder(changes.spark, "feed-slices") as temp_dir:
                result = detect_changes(batch_df, shards.read(), feed, temp_dir)
                changes.append(result.changes, mark=mark)
                late.keep(
                    processed_ids.unseen(result.overtaken),
                    "a later message of its key came first",
                )
                shards.rewrite(lambda _: result.known, mark)
        processed_ids.add(batch_df, mark)

    return for_each_batch(keyed_df, checkpoint, process_batch, [changes])


def route_by_lateness(
    messages_df: DataFrame,
    feed: FeedSpec,
    history_df: DataFrame,
    spec: HistorySpec,
    loadable: Table,
    quarantine: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Route each message exactly once: to `loadable` if its date is still open for its key, else to `quarantine`.

    Both tables get the output columns of `route_messages`. Each key's open date is initialized from
    `history_df` and stored in a side table of `loadable`. Message counts per route are logged for every batch.
    """
    initial_dates_df = get_open_dates(history_df, feed.keys, spec.start_day())
    open_dates = Table.create(
        loadable.spark, f"{loadable.name}_open_dates", initial_dates_df.schema
    )
    if not open_dates.latest().has(bootstrap_offset := WriteOffset("history", 0)):
        BatchStateShards(open_dates, history_df, feed.keys).rewrite(
            lambda _: initial_dates_df, bootstrap_offset
        )
    processed_ids = ProcessedIdStore(loadable, messages_df, feed.message_id)
    route_counts = [
        F.count_if(F.col("route") == route).alias(route) for route in ROUTES
    ]

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        with scratch_folder(loadable.spark, "routed-messages") as temp_dir:
            new_df = materialize(
                processed_ids.unseen(batch_df).distinct(), temp_dir / "fresh"
            )
            shards = BatchStateShards(open_dates, new_df, feed.keys)
            observation = Observation()
            routed_df = route_messages(new_df, shards.read(), feed).observe(
                observation, *route_counts
            )
            routed_df = materialize(routed_df, temp_dir / "routed")
            loadable.append(routed_df.filter(F.col("route") == LOAD), mark=mark)
            quarantine.append(routed_df.filter(F.col("route") != LOAD), mark=mark)
            batch_dates_df = get_open_dates(routed_df, feed.keys, F.col("change_date"))
            shards.rewrite(
                lambda existing_df: get_open_dates(
                    existing_df.unionByName(batch_dates_df),
                    feed.keys,
                    F.col("open_date"),
                ),
                mark,
            )
            log.info(
                "%s: %s",
                loadable.name,
                {route: count for route, count in observation.get.items() if count},
            )
            processed_ids.add(new_df, mark)

    return for_each_batch(
        messages_df, checkpoint, process_batch, [loadable, quarantine]
    )


def monitor_feed(
    messages_df: DataFrame,
    feed: FeedSpec,
    hourly_metrics: Table,
    checkpoint: str,
    late_after: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Maintain the output of `aggregate_hourly_faults` in `hourly_metrics`, without a watermark that could drop rows.

    Deliveries are recorded in a narrow side table. Both tables are partitioned by day, and each batch
    recomputes only the hours it contains, reading only the affected partitions.
    """
    epoch_day = F.unix_date(F.to_date("hour_start"))
    epoch_hour = epoch_day * 24 + F.hour("hour_start")
    faults_df = flag_message_faults(messages_df, feed, late_after).withColumn(
        "hour_no", epoch_hour
    )
    deliveries = Table.create(
        hourly_metrics.spark, f"{hourly_metrics.name}_deliveries", faults_df.schema
    )

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        hours = [
            hour for (hour,) in batch_df.select("hour_no").dropna().distinct().collect()
        ]
        if not hours:
            return
        day_labels = {DEFAULT_LABEL, *(str(hour // 24) for hour in hours)}
        deliveries.append(batch_df, epoch_day, mark)
        recomputed_df = aggregate_hourly_faults(
            deliveries.read_labels(day_labels)
            .filter(F.col("hour_no").isin(hours))
            .drop("hour_no")
        )

        def upsert_hours(existing_df: DataFrame) -> DataFrame:
            return existing_df.filter(~epoch_hour.isin(hours)).unionByName(
                recomputed_df.select(*existing_df.columns)
            )

        hourly_metrics.rewrite(
            upsert_hours,
            epoch_day,
            mark,
            only=lambda folder: label_of(folder) in day_labels,
        )

    return for_each_batch(faults_df, checkpoint, process_batch, [deliveries])
