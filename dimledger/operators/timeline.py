"""Point-in-time and date range queries on history tables.

Start and end dates are inclusive, and a null means unbounded. When versions of a key overlap,
the one with the latest start takes precedence, so no day is counted twice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import column, columns, pack, unpack_struct
from dimledger.functions.comparison import is_distinct_from
from dimledger.functions.days import UNBOUNDED_END, to_epoch_day
from dimledger.operators.screening import get_latest_per_key
from dimledger.spec import FAR_FUTURE, HistorySpec

# Columns holding the inclusive bounds of each `valid_spans` row, as epoch days.
FROM_DAY = "_from_day"
TO_DAY = "_to_day"


def as_of(history: DataFrame, spec: HistorySpec, as_of_date: date) -> DataFrame:
    """Return the version of each key that was valid on `as_of_date`."""
    return get_latest_per_key(
        history.filter(spec.reaches(as_of_date, as_of_date)), spec.keys, [spec.start]
    )


def diff_between(
    history: DataFrame, spec: HistorySpec, old_date: date, new_date: date
) -> DataFrame:
    """Return keys whose state differs between two dates, with `change_type` and `old_`/`new_` columns."""
    tracked = spec.tracked(history.columns)
    valid_on_old = spec.reaches(old_date, old_date)
    valid_on_new = spec.reaches(new_date, new_date)
    states = (
        history.filter(valid_on_old | valid_on_new)
        .groupBy(*columns(spec.keys))
        .agg(
            F.max_by(pack(tracked), F.when(valid_on_old, spec.first_day())).alias(
                "_old"
            ),
            F.max_by(pack(tracked), F.when(valid_on_new, spec.first_day())).alias(
                "_new"
            ),
        )
    )
    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return states.filter(
        is_distinct_from(old, new, states.schema["_old"].dataType)
    ).select(
        *columns(spec.keys),
        change_type.alias("change_type"),
        *old_and_new_columns(old, new, tracked),
    )


def old_and_new_columns(old: Column, new: Column, names: Sequence[str]) -> list[Column]:
    """Flatten two structs into `old_<name>` and `new_<name>` columns."""
    return [
        state[name].alias(f"{prefix}_{name}")
        for prefix, state in (("old", old), ("new", new))
        for name in names
    ]


def valid_spans(
    history: DataFrame, spec: HistorySpec, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return non-overlapping spans (FROM_DAY to TO_DAY) per key, with the valid version's `attribute_cols`.

    A version is truncated when the next one starts. If it ends earlier, the gap is filled by older
    versions that have not ended, latest start first. Resolving n overlapping versions takes O(n log n).
    """
    versions = F.col("_versions")
    boundaries = F.col("_cuts")
    end = F.col("_end")
    has_overlap = F.size(versions) > 1
    levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(versions) + 0.5)).cast("int"))

    def build_span(from_day: Column, to_day: Column, index: Column | int) -> Column:
        version = F.get(versions, index)["_version"]
        return F.struct(
            from_day.alias(FROM_DAY), to_day.alias(TO_DAY), version.alias("_version")
        )

    def stride(level: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), level)

    def append_level(acc: Column, level: Column) -> Column:
        prev_level = F.get(acc, level)
        next_level = F.transform(
            prev_level,
            lambda max_end, k: F.greatest(
                max_end, F.get(prev_level, k - stride(level))
            ),
        )
        return F.array_append(acc, next_level)

    def find_version(day: Column) -> Column:
        """Return the index of the version valid on `day`.

        Uses two binary searches: forward to the last version that has started, then back past expired versions.
        """

        def step_forward(k: Column, level: Column) -> Column:
            return F.when(
                F.get(versions, k + stride(level))["_first"] <= day, k + stride(level)
            ).otherwise(k)

        def step_back(k: Column, level: Column) -> Column:
            return F.when(
                F.get(F.get("_reach", level), k) < day, k - stride(level)
            ).otherwise(k)

        return F.aggregate(
            F.reverse(levels),
            F.aggregate(F.reverse(levels), F.lit(0), step_forward),
            step_back,
        )

    # Range-maximum sparse table: `_reach[level][k]` is the latest end among the 2^level versions up to index k.
    sparse_table = F.aggregate(levels, F.array(versions["_last"]), append_level)
    change_days = F.array_union(
        versions["_first"],
        F.transform(versions["_last"], lambda last_day: last_day + 1),
    )
    split_spans = F.transform(
        boundaries,
        lambda day, k: build_span(
            day, F.coalesce(F.get(boundaries, k + 1) - 1, end), find_version(day)
        ),
    )
    single_span = F.array(build_span(versions[0]["_first"], end, 0))
    return (
        _group_overlapping_versions(history, spec, attribute_cols)
        .withColumn("_reach", F.when(has_overlap, sparse_table))
        .withColumn(
            "_cuts",
            F.when(
                has_overlap, F.sort_array(F.filter(change_days, lambda day: day <= end))
            ),
        )
        .select(
            *columns(spec.keys),
            F.inline(F.when(has_overlap, split_spans).otherwise(single_span)),
        )
        .select(
            *columns(spec.keys),
            FROM_DAY,
            TO_DAY,
            *unpack_struct(F.col("_version"), attribute_cols),
        )
    )


def _group_overlapping_versions(
    history: DataFrame, spec: HistorySpec, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and overlap group (`_era`), with `_versions` sorted by start and the effective `_end`.

    A version that ends no earlier than all preceding versions starts a new group, and its range contains
    the rest of that group. In a history without overlaps, every group has a single version.
    """
    keys = columns(spec.keys)
    start = F.col("_first")
    end = F.col("_last")
    capped_end = F.least(spec.last_day(), F.lit(to_epoch_day(FAR_FUTURE)))
    window = spec.by_key().orderBy(start)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    versions = F.array_sort(
        F.collect_list(F.struct(start, end, "_version")),
        lambda a, b: a["_first"] - b["_first"],
    )
    return (
        history.filter(spec.has_days())
        .select(
            *keys,
            spec.first_day().alias("_first"),
            capped_end.alias("_last"),
            pack(attribute_cols).alias("_version"),
        )
        .withColumn("_until", F.lead(start, 1, UNBOUNDED_END + 1).over(window) - 1)
        .withColumn("_begins_era", end >= F.max(end).over(running_window))
        .withColumn("_era", F.count_if("_begins_era").over(running_window))
        .groupBy(*keys, "_era")
        .agg(
            versions.alias("_versions"),
            F.least(F.max(end), F.max("_until")).alias("_end"),
        )
    )


def _clip_valid_spans(
    history: DataFrame,
    spec: HistorySpec,
    attribute_cols: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the valid spans clipped to `start_date` through `end_date`, inclusive."""
    spans = valid_spans(
        history.filter(spec.reaches(start_date, end_date)), spec, attribute_cols
    )
    return spans.withColumns(
        {
            FROM_DAY: F.greatest(FROM_DAY, F.lit(to_epoch_day(start_date))),
            TO_DAY: F.least(TO_DAY, F.lit(to_epoch_day(end_date))),
        }
    ).filter(F.col(FROM_DAY) <= F.col(TO_DAY))


def month_end_snapshots(
    history: DataFrame,
    spec: HistorySpec,
    attribute_cols: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return each key with its `attribute_cols` as of every `month_end` from `start_date` through `end_date`."""

    def get_month_offset(day: Column) -> Column:
        as_date = F.date_from_unix_date(day)
        return (
            (F.year(as_date) - start_date.year) * 12
            + F.month(as_date)
            - start_date.month
        )

    first_month = get_month_offset(F.col(FROM_DAY))
    last_month = get_month_offset(F.col(TO_DAY) + 1) - 1
    month_end = F.last_day(
        F.add_months(
            F.date_from_unix_date(F.lit(to_epoch_day(start_date))), F.col("_month")
        )
    )
    return (
        _clip_valid_spans(history, spec, attribute_cols, start_date, end_date)
        .filter(first_month <= last_month)
        .withColumn("_month", F.explode(F.sequence(first_month, last_month)))
        .select(month_end.alias("month_end"), *columns([*spec.keys, *attribute_cols]))
    )


def time_weighted_by_year(
    history: DataFrame,
    spec: HistorySpec,
    measure: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Aggregate an integer or decimal measure by key and year, weighting each valid day equally.

    Returns `calendar_year`, `covered_days`, `valued_days` (days with a non-null measure),
    `mean_value`, `min_value` and `max_value`.
    """
    year = F.col("calendar_year")
    years = F.sequence(
        *(F.year(F.date_from_unix_date(bound)) for bound in (FROM_DAY, TO_DAY))
    )
    year_start, year_end = (
        F.unix_date(F.make_date(year, F.lit(m), F.lit(d)))
        for m, d in ((1, 1), (12, 31))
    )
    days = F.least(TO_DAY, year_end) - F.greatest(FROM_DAY, year_start) + 1
    value = column(measure)
    non_null_days = F.sum(F.when(value.isNotNull(), days).otherwise(0))
    weighted_sum = F.sum(value * days.cast("decimal(3,0)"))
    return (
        _clip_valid_spans(history, spec, [measure], start_date, end_date)
        .withColumn("calendar_year", F.explode(years))
        .groupBy(*columns(spec.keys), year)
        .agg(
            F.sum(days).cast("int").alias("covered_days"),
            non_null_days.cast("int").alias("valued_days"),
            F.try_divide(weighted_sum.cast("double"), non_null_days).alias(
                "mean_value"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
