"""Full-history maintenance: compaction, repair, rollback, changing the open end date and placeholders.

Windows see at most one row per key and day. `repair` cannot assume that and aggregates first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import (
    all_not_null,
    column,
    columns,
    pack,
    unpack_struct,
)
from dimledger.functions.comparison import is_distinct_from
from dimledger.functions.days import UNBOUNDED_END, date_literal, to_epoch_day
from dimledger.functions.schemas import align
from dimledger.operators import skew
from dimledger.operators.screening import count_copies
from dimledger.operators.versions import close_versions, open_versions, reopen_versions
from dimledger.spec import HistorySpec


def compact(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Drop versions with an empty validity interval and merge adjacent versions with equal tracked values.

    Each merged run keeps its first start date and its last end date and flag, and `versions_joined`
    counts its versions. Versions are never merged across a gap.
    """
    spec = spec.resolve(history.columns)
    by_start = spec.by_start()
    start = column(spec.start)
    tracked = spec.tracked(history.columns)
    versions = history.filter(spec.has_days()).select(
        *columns([*spec.keys, *spec.audit]), pack(tracked).alias("_state")
    )
    with_next = versions.withColumns(
        {
            "_position": F.row_number().over(by_start).cast("bigint"),
            "_oldest_start": F.first(start).over(by_start),
            "_next_start": F.lead(start).over(by_start),
            "_next_state": F.lead("_state").over(by_start),
        }
    )
    merges_with_next = F.unix_date("_next_start").eqNullSafe(
        spec.last_day() + 1
    ) & ~is_distinct_from(
        F.col("_state"), F.col("_next_state"), versions.schema["_state"].dataType
    )

    # Keep only the last version of each run. The previous run's `_next_start` gives its start date.
    return (
        with_next.filter(~merges_with_next)
        .withColumns(
            {
                spec.start: F.coalesce(
                    F.lag("_next_start").over(by_start), "_oldest_start"
                ),
                "versions_joined": F.col("_position")
                - F.lag("_position", 1, 0).over(by_start),
                **{name: F.col("_state")[name] for name in tracked},
            }
        )
        .select(*columns(history.columns), "versions_joined")
    )


def repair(
    history: DataFrame, spec: HistorySpec, open_from: date, tiebreakers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Repair an invalid history so that it can be loaded. Return the repaired history and the dropped rows.

    An end date that is null, or on or after `open_from`, is treated as open. Rows are deduplicated by
    key and start date, keeping the latest end date and then the greatest `tiebreakers` values. A version
    that overlaps its successor is truncated, and flags are recomputed.

    Dropped rows are returned as stored, with the number of `copies` dropped and the `reason`: null_key,
    reversed, conflict or repeated.
    """
    spec = spec.resolve(history.columns)
    names = history.columns
    last_day = F.when(
        spec.last_day() < to_epoch_day(open_from), spec.last_day()
    ).otherwise(UNBOUNDED_END)
    invalid_reason = F.when(~all_not_null(spec.keys), "null_key").when(
        last_day < spec.first_day(), "reversed"
    )
    version_key = pack([*spec.keys, spec.start]).alias("_identity")
    sort_key = F.struct(
        last_day.alias("last_day"),
        pack(tiebreakers).alias("preferred"),
        pack(names).alias("row"),
    )
    candidates = history.filter(invalid_reason.isNull())
    deduped = candidates.groupBy(version_key).agg(
        F.max(sort_key)["row"].alias("_winner"), F.count("*").alias("_rivals")
    )

    exclusive_end = F.least(
        last_day + 1, F.unix_date(F.lead(column(spec.start)).over(spec.by_start()))
    )
    is_open = F.col("_ends_before") > UNBOUNDED_END
    versions = deduped.select(*unpack_struct(F.col("_winner"), names)).withColumn(
        "_ends_before", exclusive_end
    )
    closed = close_versions(
        versions, spec, F.date_from_unix_date("_ends_before"), ~is_open
    )
    repaired = reopen_versions(closed, spec, is_open).drop("_ends_before")

    duplicates = deduped.filter(F.col("_rivals") > 1)
    hot_keys = skew.top_hot_keys(
        duplicates.groupBy(skew.key_hash(["_identity"])).agg(
            skew.salt_bucket_count(F.sum("_rivals"))
        )
    )
    joined = skew.salted_join_with_hot_keys(
        count_copies(history).select("*", version_key),
        duplicates,
        hot_keys,
        ["_identity"],
        names,
    )
    reason = invalid_reason.when(pack(names) != F.col("_winner"), "conflict").otherwise(
        "repeated"
    )
    dropped_copies = F.col("copies") - (reason == "repeated").cast("int")
    dropped = joined.select(
        *columns(names), dropped_copies.alias("copies"), reason.alias("reason")
    )
    return repaired, dropped.filter(F.col("copies") > 0)


def _rollback_conditions(spec: HistorySpec, cutoff: date) -> tuple[Column, Column]:
    """Return predicates for versions opened after `cutoff` and for earlier versions closed after it."""
    opened_later = spec.first_day() > to_epoch_day(cutoff)
    return opened_later, ~opened_later & ~spec.is_current() & (
        spec.last_day() >= to_epoch_day(cutoff)
    )


def roll_back(history: DataFrame, spec: HistorySpec, cutoff: date) -> DataFrame:
    """Undo the effects of loads dated after `cutoff`. Requires no shuffle."""
    opened_later, closed_later = _rollback_conditions(spec, cutoff)
    return reopen_versions(history.filter(~opened_later), spec, closed_later)


def count_rollback_changes(
    history: DataFrame, spec: HistorySpec, cutoff: date
) -> DataFrame:
    """Return one row with the number of versions that would be `removed` and `reopened` by `roll_back`."""
    opened_later, closed_later = _rollback_conditions(spec, cutoff)
    return history.agg(
        F.count_if(opened_later).alias("removed"),
        F.count_if(closed_later).alias("reopened"),
    )


def change_open_end(
    history: DataFrame, spec: HistorySpec, open_end: date | None
) -> DataFrame:
    """Set the end date of every current version to `open_end`, leaving everything else unchanged."""
    end = F.when(spec.is_current(), date_literal(open_end)).otherwise(column(spec.end))
    return history.withColumn(spec.resolve(history.columns).end, end)


def build_placeholder_versions(
    facts: DataFrame, history: DataFrame, spec: HistorySpec, day: Column
) -> DataFrame:
    """Build an inferred member for each fact key that is missing from the history.

    Each is an open version with null attributes that starts on the key's earliest `day`.
    """
    spec = spec.resolve(history.columns)
    keys = columns(spec.keys)
    fact_keys = facts.filter(all_not_null(spec.keys) & day.isNotNull()).select(
        *keys, day.alias("_day")
    )
    missing_keys = (
        fact_keys.unionByName(history.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("_day").alias("_day"),
            F.bool_or(F.col("_day").isNull()).alias("_known"),
        )
        .filter(~F.col("_known"))
    )
    placeholders = missing_keys.withColumns(
        {name: F.lit(None) for name in spec.tracked(history.columns)}
    )
    return align(open_versions(placeholders, spec, F.col("_day")), history.schema)
