"""Data quality checks and reconciliation for history tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import all_not_null, column, columns
from dimledger.functions.comparison import to_comparable
from dimledger.functions.days import bound_as_date, date_literal, to_epoch_day
from dimledger.functions.schemas import align
from dimledger.operators.screening import CONFLICT, NULL_KEY, screen_rows
from dimledger.spec import ACTIVE, FAR_FUTURE, INACTIVE, HistorySpec


def audit_rows(history: DataFrame, spec: HistorySpec, run_date: date) -> DataFrame:
    """Return one row per distinct record and failed check (`fault`), with its occurrence count in `copies`."""
    spec = spec.resolve(history.columns)
    run_day = to_epoch_day(run_date)
    checks = {
        "null_key": F.col("verdict") == NULL_KEY,
        "repeated": F.col("copies") > 1,
        "conflict": F.col("verdict") == CONFLICT,
        "reversed": spec.last_day() + 1 < spec.first_day(),
        "future_start": spec.first_day() > run_day,
        "hidden_open": ~spec.is_current() & (spec.last_day() >= run_day),
    }
    if spec.flag:
        checks["wrong_flag"] = ~column(spec.flag).eqNullSafe(
            F.when(spec.is_current(), ACTIVE).otherwise(INACTIVE)
        )
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        screen_rows(history, spec.keys, within=[spec.start])
        .select(
            *columns(history.columns), F.explode(violations).alias("fault"), "copies"
        )
        .filter(F.col("fault").isNotNull())
    )


def find_overlaps(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the maximal intervals where a key's versions overlap: `from_date`, `to_date`, `max_versions`.

    Uses a sweep line to avoid a self-join. Each version emits +1 on its first day and -1 the day after its
    last. These deltas are summed per key and day, and their running total is the active version count.
    """
    keys = columns(spec.keys)
    day = F.col("_day")
    depth = F.col("_depth")
    end_exclusive = F.least(spec.last_day(), F.lit(to_epoch_day(FAR_FUTURE))) + 1
    deltas = F.stack(
        F.lit(2), spec.first_day(), F.lit(1), end_exclusive, F.lit(-1)
    ).alias("_day", "_step")
    running_window = (
        spec.by_key()
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_overlapping = depth > 1
    was_overlapping = depth - F.col("_step") > 1
    return (
        history.filter(all_not_null(spec.keys) & spec.has_days())
        .select(*keys, deltas)
        .groupBy(*keys, day)
        .agg(F.sum("_step").alias("_step"))
        .filter(F.col("_step") != 0)
        .withColumn("_depth", F.sum("_step").over(running_window))
        .filter(is_overlapping | was_overlapping)
        .withColumn("_stretch", F.count_if(~was_overlapping).over(running_window))
        .groupBy(*keys, "_stretch")
        .agg(
            bound_as_date(F.min(day)).alias("from_date"),
            bound_as_date(F.max(day) - 1).alias("to_date"),
            F.max(depth).alias("max_versions"),
        )
        .drop("_stretch")
    )


def find_gaps(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the uncovered intervals between a key's versions: `gap_start`, `gap_end`, `gap_days`."""
    preceding = (
        spec.by_key().orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    )
    start_day = F.col("_first")
    max_prev_end = F.col("_reached")
    return (
        history.filter(spec.has_days())
        .select(
            *columns(spec.keys),
            spec.first_day().alias("_first"),
            spec.last_day().alias("_last"),
        )
        .withColumn("_reached", F.max("_last").over(preceding))
        .filter(start_day > max_prev_end + 1)
        .select(
            *columns(spec.keys),
            bound_as_date(max_prev_end + 1).alias("gap_start"),
            bound_as_date(start_day - 1).alias("gap_end"),
            (start_day - max_prev_end - 1).alias("gap_days"),
        )
    )


def reconcile(
    legacy: DataFrame, new: DataFrame, spec: HistorySpec, open_ends: list[date]
) -> DataFrame:
    """Compare two history tables by start date for each key in the legacy table.

    Counts start dates as `matching`, `differing`, `only_legacy` or `only_new`, and sets `agrees` if all
    match. Flags are ignored, and end dates that are null or in `open_ends` are treated as equal.
    """
    spec = spec.resolve(new.columns)
    keys, end = columns(spec.keys), column(spec.end)
    closed_end = F.when(~end.isin(*map(date_literal, open_ends)), end)
    schema = new.select(
        *columns([*spec.business(new.columns), spec.start, spec.end])
    ).schema

    def align_and_tag(history: DataFrame, is_legacy: bool) -> DataFrame:
        state = F.struct(
            *columns(spec.tracked(new.columns)), closed_end.alias(spec.end)
        )
        return align(history, schema).select(
            *keys,
            column(spec.start),
            state.alias("_state"),
            F.lit(is_legacy).alias("_is_legacy"),
        )

    combined = (
        align_and_tag(legacy, True)
        .unionByName(align_and_tag(new, False))
        .filter(all_not_null(spec.keys))
    )
    state = to_comparable(F.col("_state"), combined.schema["_state"].dataType)
    versions = combined.groupBy(*keys, column(spec.start)).agg(
        F.bool_or("_is_legacy").alias("_in_legacy"),
        F.bool_or(~F.col("_is_legacy")).alias("_in_new"),
        (F.min(state) == F.max(state)).alias("_equal"),
    )
    in_legacy = F.col("_in_legacy")
    in_new = F.col("_in_new")
    is_equal = F.col("_equal")
    return (
        versions.groupBy(*keys)
        .agg(
            F.count_if(in_legacy & in_new & is_equal).alias("matching"),
            F.count_if(in_legacy & in_new & ~is_equal).alias("differing"),
            F.count_if(~in_new).alias("only_legacy"),
            F.count_if(~in_legacy).alias("only_new"),
            F.bool_and(in_legacy & in_new & is_equal).alias("agrees"),
        )
        .filter(F.col("matching") + F.col("differing") + F.col("only_legacy") > 0)
    )
