"""Backfill a history table from dated states in one batch instead of replaying daily loads.

Raw rows are deduplicated by key and day before windowing, so even a hot key is bounded by the number of days.
"""

from collections.abc import Sequence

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
from dimledger.functions.days import bound_as_date
from dimledger.functions.schemas import align
from dimledger.operators.screening import get_latest_per_key
from dimledger.operators.versions import close_versions, open_versions
from dimledger.spec import HistorySpec

# Priorities for events with the same key and day. The highest takes precedence.
_ABSENT, _STORED, _REPORTED = range(3)


def get_daily_states(
    messages: DataFrame, spec: HistorySpec, time_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the latest message per key and day of `time_col`, with that day in the start column.

    Messages with a null key or timestamp are ignored. Hot keys are partially aggregated before the shuffle.
    """
    dated = messages.filter(all_not_null([*spec.keys, time_col])).withColumn(
        spec.start, F.to_date(column(time_col))
    )
    return get_latest_per_key(
        dated, [*spec.keys, spec.start], [time_col, *tie_breakers]
    )


def history_from_states(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build a history in which each state is valid from its start date until the key's next change."""
    tracked = spec.tracked(states.columns)
    return _versions(_to_state_events(states, spec, tracked, _REPORTED), spec, tracked)


def history_from_snapshots(
    df: DataFrame,
    snapshots: DataFrame,
    spec: HistorySpec,
    id_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Build the history that loading each snapshot in order as a full refresh would produce.

    `snapshots` contains `id_col` and `run_date`; the snapshot with the highest ID is used for each date.
    `df` contains `id_col` and the business columns. Duplicate keys within a snapshot are resolved by
    keeping the row with the highest `tie_breakers` values.
    """
    # One row per date, so the unpartitioned window and the broadcast both stay small.
    calendar = (
        snapshots.groupBy(F.col("run_date").alias(spec.start))
        .agg(F.max(column(id_col)).alias(id_col))
        .withColumn(
            "_next_date",
            F.lead(column(spec.start)).over(Window.orderBy(column(spec.start))),
        )
    )
    tracked = spec.tracked(df.drop(id_col).columns)
    dated = (
        df.filter(all_not_null(spec.keys))
        .join(F.broadcast(calendar), id_col)
        .drop(id_col)
    )
    states = get_latest_per_key(
        dated, [*spec.keys, spec.start, "_next_date"], tie_breakers
    )
    return _versions(
        _to_state_events(states, spec, tracked, _REPORTED, F.unix_date("_next_date")),
        spec,
        tracked,
    )


def splice(history: DataFrame, states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge backdated states, with their effective date in the start column, into an existing history.

    Each state is valid until the key's next event in `history` or `states`: a version start, a version
    end or another state. Adjacent versions with identical values are merged.
    """
    spec = spec.resolve(history.columns)
    tracked = spec.tracked(history.columns)
    closed_on = F.when(~spec.is_current(), spec.last_day() + 1)
    existing = _to_state_events(
        history.filter(spec.has_days()), spec, tracked, _STORED, closed_on
    )
    incoming = _to_state_events(states, spec, tracked, _REPORTED)
    return align(
        _versions(existing.unionByName(incoming), spec, tracked), history.schema
    )


def _to_state_events(
    df: DataFrame,
    spec: HistorySpec,
    tracked: Sequence[str],
    priority: int,
    expiry_day: Column | None = None,
) -> DataFrame:
    """Convert each row to a state event with an effective day, a priority and an optional expiry day."""
    return df.select(
        *columns(spec.keys),
        spec.first_day().alias("_day"),
        F.lit(priority).alias("_weight"),
        pack(tracked).alias("_state"),
        (F.lit(None).cast("int") if expiry_day is None else expiry_day).alias(
            "_gone_on"
        ),
    )


def _versions(
    events: DataFrame, spec: HistorySpec, tracked: Sequence[str]
) -> DataFrame:
    """Build versions in one shuffle from the highest-priority event per key and day, skipping unchanged states."""
    keys = columns(spec.keys)
    day = F.col("_day")
    state = F.col("_state")
    state_type = events.schema["_state"].dataType.toNullable()
    tombstone = F.struct(
        F.col("_gone_on").alias("_day"),
        F.lit(_ABSENT).alias("_weight"),
        F.lit(None).cast(state_type).alias("_state"),
    )
    event_window = spec.by_key().orderBy(day, "_weight")
    changes = (
        events.repartition(*keys)
        .select(*keys, F.inline(F.array(F.struct(day, "_weight", state), tombstone)))
        .filter(day.isNotNull())
        .withColumn("_overruled", F.lead(day).over(event_window).eqNullSafe(day))
        .filter(~F.col("_overruled"))
        .withColumn("_before", F.lag(state).over(event_window))
        .filter(is_distinct_from(state, F.col("_before"), state_type))
        .withColumn("_next_date", bound_as_date(F.lead(day).over(event_window)))
        .filter(state.isNotNull())
    )
    next_date = F.col("_next_date")
    opened = open_versions(changes, spec, bound_as_date(day))
    return close_versions(opened, spec, next_date, next_date.isNotNull()).select(
        *keys, *unpack_struct(state, tracked), *columns(spec.audit)
    )
