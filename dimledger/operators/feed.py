"""Operators on a change feed in which each message carries the full state of one key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import (
    all_not_null,
    column,
    columns,
    pack,
    unpack_struct,
)
from dimledger.functions.comparison import is_distinct_from
from dimledger.operators.screening import LOAD, NULL_KEY, get_latest_per_key
from dimledger.operators.skew import salted_lookup_join
from dimledger.sources.folders import Folder, materialize

# Routes assigned by `route_messages`.
UNDATED = "undated"
LATE = "late"
ROUTES = (NULL_KEY, UNDATED, LATE, LOAD)


@dataclass(frozen=True)
class FeedSpec:
    """Column names of a change feed. Rows with the same `message_id` are deliveries of the same message."""

    keys: Sequence[str]
    tracked: Sequence[str]
    message_id: str
    changed_at: str
    received_at: str

    @property
    def change_order(self) -> list[str]:
        """The columns that order messages by event time."""
        return [self.changed_at, self.message_id]

    @property
    def arrival_order(self) -> list[str]:
        """The columns that order messages by first arrival time."""
        return [self.received_at, self.message_id]


def get_latest_states(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the latest message per key by event time. A null event time sorts first."""
    return get_latest_per_key(
        messages.filter(all_not_null(feed.keys)), feed.keys, feed.change_order
    )


def select_keyed_messages(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Select the key, tracked and arrival order columns of messages with a non-null key."""
    return messages.filter(all_not_null(feed.keys)).select(
        *columns([*feed.keys, *feed.tracked, *feed.arrival_order])
    )


class ChangeDetectionResult(NamedTuple):
    """The detected `changes`, the updated state per key (`known`) and the stale messages (`overtaken`)."""

    changes: DataFrame
    known: DataFrame
    overtaken: DataFrame


def detect_changes(
    messages: DataFrame, known: DataFrame, feed: FeedSpec, scratch: Folder
) -> ChangeDetectionResult:
    """Find messages that differ from the previous one for their key, adding `is_first` and `old_` columns.

    `known` holds the last processed message per key, with the schema of `select_keyed_messages`.
    Messages at or before that watermark, whether redelivered or late, are returned as `overtaken`.

    A hot key may account for most of the feed, so no window spans all of a key's messages. They are
    range-partitioned into evenly sized slices and compared within each, and a slice's first message
    is compared with the last of the previous slice. Range boundaries depend on sampling, so the
    slices are materialized to `scratch` to keep them stable.
    """
    keys = columns(feed.keys)
    position = F.col("_place")
    state = F.col("_state")
    prev_state = F.col("_before")
    fresh, stale = _split_at_watermark(
        select_keyed_messages(messages, feed), known, feed, scratch / "in-doubt"
    )
    sliced = materialize(_detect_changes_in_slices(fresh, feed), scratch / "slices")

    seed_rows = known.select(
        *keys,
        F.lit(-1).alias("_slice"),
        F.struct(*_pack_position_and_state(feed)).alias("_end"),
    )
    boundaries = sliced.filter(prev_state.isNull()).unionByName(
        seed_rows, allowMissingColumns=True
    )
    boundary_changes = (
        boundaries.withColumn(
            "_before",
            F.lag("_end._state").over(Window.partitionBy(*keys).orderBy("_slice")),
        )
        .filter(state.isNotNull())
        .filter(is_distinct_from(state, prev_state, sliced.schema["_state"].dataType))
    )
    changes = sliced.filter(prev_state.isNotNull()).unionByName(boundary_changes)
    latest = (
        boundaries.groupBy(*keys)
        .agg(F.max_by("_end", "_slice").alias("_end"))
        .select(*keys, "_end.*")
    )
    return ChangeDetectionResult(
        changes=changes.select(
            position[feed.message_id].alias(feed.message_id),
            *keys,
            *unpack_struct(state, feed.tracked),
            prev_state.isNull().alias("is_first"),
            *(prev_state[name].alias(f"old_{name}") for name in feed.tracked),
        ),
        known=latest.select(
            *keys,
            *unpack_struct(state, feed.tracked),
            *unpack_struct(position, feed.arrival_order),
        ),
        overtaken=stale,
    )


def _pack_position_and_state(feed: FeedSpec) -> list[Column]:
    return [
        pack(feed.arrival_order).alias("_place"),
        pack(feed.tracked).alias("_state"),
    ]


def _detect_changes_in_slices(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Keep messages that differ from the previous state (`_before`) within each key and `_slice`.

    The first row of each group is always kept. It has a null `_before` and the group's last message as `_end`.
    """
    keys = columns(feed.keys)
    prev_state = F.col("_before")
    partitioned = (
        messages.repartitionByRange(*keys, *columns(feed.arrival_order))
        .withColumn("_slice", F.spark_partition_id())
        .repartition(*keys, "_slice")
        .select(*keys, "_slice", *_pack_position_and_state(feed))
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_place")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.withColumns(
            {
                "_before": F.lag("_state").over(window),
                "_end": F.last(F.struct("_place", "_state")).over(full_window),
            }
        )
        .filter(
            is_distinct_from(
                F.col("_state"), prev_state, partitioned.schema["_state"].dataType
            )
        )
        .withColumn("_end", F.when(prev_state.isNull(), F.col("_end")))
    )


def _split_at_watermark(
    messages: DataFrame, known: DataFrame, feed: FeedSpec, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate messages and split them into those after their key's watermark in `known` and the rest.

    Only the few potentially stale messages are joined. They are materialized to `scratch` to avoid recomputation.
    """
    position = pack(feed.arrival_order)
    received_at = column(feed.received_at)
    max_received_at = known.agg(F.max(received_at)).scalar()
    may_be_stale = (
        F.lit(False)
        if known.isEmpty()
        else F.coalesce(received_at <= max_received_at, F.lit(False))
    )
    watermarks = known.select(*columns(feed.keys), position.alias("_known"))
    candidates = salted_lookup_join(
        messages.filter(may_be_stale).distinct(),
        watermarks,
        feed.keys,
        [feed.message_id],
    )
    candidates = materialize(candidates, scratch)
    if candidates.isEmpty():
        return messages.distinct(), messages.limit(0)
    is_fresh = F.col("_known").isNull() | (position > F.col("_known"))
    fresh, stale = (
        candidates.filter(condition).drop("_known")
        for condition in (is_fresh, ~is_fresh)
    )
    return messages.filter(~may_be_stale).distinct().unionByName(fresh), stale


def get_open_dates(df: DataFrame, keys: Sequence[str], day: Column) -> DataFrame:
    """Return each key's latest `day` as `open_date`, the earliest date for which it can still be loaded."""
    return (
        df.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(F.max(day).alias("open_date"))
    )


def route_messages(
    messages: DataFrame, open_dates: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Add `change_date`, `open_date` and a `route` (null_key, undated, late or load) to deduplicated messages.

    A message's open date is the maximum of its key's date in `open_dates` (see `get_open_dates`) and the
    change dates of the key's earlier arrivals. It is late if its change date precedes its open date.
    Only the first arrival of each change date that advances the open date is collected, so the array
    per key is bounded by the number of distinct dates.
    """
    keys = columns(feed.keys)
    position = pack(feed.arrival_order)
    day = F.col("change_date")
    dated = messages.withColumn("change_date", F.to_date(column(feed.changed_at)))
    first_arrivals = (
        dated.filter(all_not_null(feed.keys))
        .groupBy(*keys, day)
        .agg(F.min(position).alias("_place"))
    )
    open_date_steps = (
        first_arrivals.withColumn(
            "_reached", F.max(day).over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .groupBy(*keys)
        .agg(
            F.collect_list(
                F.when(day == F.col("_reached"), F.struct("_place", day))
            ).alias("_steps")
        )
        .join(open_dates, list(feed.keys), "left")
    )
    prior_dates = F.filter("_steps", lambda step: step["_place"] < position)[
        "change_date"
    ]
    route = (
        F.when(~all_not_null(feed.keys), NULL_KEY)
        .when(day.isNull(), UNDATED)
        .when(day < F.col("open_date"), LATE)
        .otherwise(LOAD)
    )
    return (
        salted_lookup_join(dated, open_date_steps, feed.keys, [feed.message_id])
        .withColumn("open_date", F.greatest("open_date", F.array_max(prior_dates)))
        .select(*columns(dated.columns), "open_date", route.alias("route"))
    )


def flag_message_faults(
    messages: DataFrame, feed: FeedSpec, late_threshold: timedelta
) -> DataFrame:
    """Return one narrow row per delivery: `hour_start`, `message_id` and a flag for each data quality fault."""
    changed_at = column(feed.changed_at)
    received_at = column(feed.received_at)
    hour_start = received_at - F.make_dt_interval(
        F.lit(0),
        F.lit(0),
        F.minute(received_at),
        F.extract(F.lit("second"), received_at),
    )
    return messages.select(
        hour_start.alias("hour_start"),
        column(feed.message_id).alias("message_id"),
        (~all_not_null(feed.keys)).alias("null_keys"),
        changed_at.isNull().alias("undated"),
        (received_at - F.lit(late_threshold) > changed_at).alias("late"),
        (F.to_date(changed_at) < F.to_date(received_at)).alias("backdated"),
    )


def aggregate_hourly_faults(faults: DataFrame) -> DataFrame:
    """Aggregate `flag_message_faults` output by hour: `deliveries`, distinct `messages` and messages per fault."""
    flags = [
        name for name in faults.columns if name not in ("hour_start", "message_id")
    ]
    return (
        faults.groupBy(*faults.columns)
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("messages"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )
