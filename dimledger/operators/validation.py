"""Data quality checks on keys and dates that must pass before a load writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger.functions.columns import all_not_null, any_of, column, columns
from dimledger.functions.days import date_literal
from dimledger.functions.schemas import build_lossy_cast_checks
from dimledger.operators.structure import ValidationIssue, find_schema_issues
from dimledger.operators.versions import align_source, current_rows
from dimledger.sources.literals import create_local_df
from dimledger.spec import HistorySpec

ACCEPTED = 0
REJECTED = -1

# Maps each data quality rule to the message that follows its violation count.
DATA_RULES = {
    "source_duplicate_key": "keys repeat in the source",
    "source_null_key": "source rows have a null key",
    "target_duplicate_current": "keys have several current versions",
    "target_null_key": "current versions have a null key",
    "start_after_run_date": "versions start after the run date",
    "end_after_open_end": "versions end after the open end",
    "hidden_open_version": "versions that are not current end on or after the run date",
}


def _date_violation_conditions(spec: HistorySpec, run_date: date) -> dict[str, Column]:
    start = spec.start_day()
    end = spec.end_day()
    run_day = date_literal(run_date)
    return {
        "start_after_run_date": start > run_day,
        "end_after_open_end": end > date_literal(spec.open_end),
        "hidden_open_version": ~spec.is_current() & (end >= run_day),
    }


def is_in_load_scope(spec: HistorySpec, run_date: date) -> Column:
    """Return a predicate for versions that a load on `run_date` may modify or that may fail its validation."""
    return (
        spec.is_current()
        | spec.starts_on(run_date)
        | any_of(_date_violation_conditions(spec, run_date).values())
    )


def compute_load_stats(
    source: DataFrame, history: DataFrame, spec: HistorySpec, run_date: date
) -> DataFrame:
    """Return one row with the violation count for each data rule and size metrics for load planning.

    The metrics are `source_rows`, `source_key_bytes` and `current_rows`. Both sides are scanned once,
    for keys and dates only, and pre-aggregated by key before the shuffle, so hot keys cause no skew.
    """
    spec = spec.resolve(history.columns)
    keys = [f"key_{index}" for index in range(len(spec.keys))]
    aliased_keys = [key.alias(name) for key, name in zip(columns(spec.keys), keys)]
    date_checks = _date_violation_conditions(spec, run_date)
    target_flags = history.filter(is_in_load_scope(spec, run_date)).select(
        *aliased_keys,
        spec.is_current().alias("current"),
        *(check.alias(rule) for rule, check in date_checks.items()),
    )
    source_flags = align_source(source, history, spec).select(
        *aliased_keys, F.lit(True).alias("offered")
    )
    key_counts = (
        target_flags.unionByName(source_flags, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("offered", "current", *date_checks)
            )
        )
    )

    keys_not_null = all_not_null(keys)
    totals = {
        "source_duplicate_key": F.count_if(keys_not_null & (F.col("offered") > 1)),
        "source_null_key": F.sum(F.when(~keys_not_null, F.col("offered"))),
        "target_duplicate_current": F.count_if(keys_not_null & (F.col("current") > 1)),
        "target_null_key": F.sum(F.when(~keys_not_null, F.col("current"))),
        **{rule: F.sum(rule) for rule in date_checks},
        "source_rows": F.sum("offered"),
        "source_key_bytes": F.sum(
            F.when(F.col("offered") > 0, F.octet_length(F.struct(*keys).cast("string")))
        ),
        "current_rows": F.sum("current"),
    }
    return key_counts.agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items())
    )


def find_data_issues(stats: Row) -> list[ValidationIssue]:
    """Return an issue for each violated rule in a `compute_load_stats` row."""
    return [
        ValidationIssue(rule, f"{stats[rule]} {message}", stats[rule])
        for rule, message in DATA_RULES.items()
        if stats[rule]
    ]


def find_compatibility_issues(
    source: DataFrame, target: StructType, spec: HistorySpec
) -> list[ValidationIssue]:
    """Return schema issues or, if there are none, issues for numeric values that do not fit a narrower target type.

    The source is scanned only if a column requires a narrowing cast.
    """
    issues = find_schema_issues(source.schema, target, spec)
    cast_checks = build_lossy_cast_checks(source.schema, target)
    if issues or not cast_checks:
        return issues
    counts = zip(
        cast_checks,
        source.agg(*map(F.count_if, cast_checks.values())).first(),
        strict=True,
    )
    return [
        ValidationIssue("column_range", f"{count} values do not fit {name}", count)
        for name, count in counts
        if count
    ]


def validate(
    source: DataFrame, history: DataFrame, spec: HistorySpec, run_date: date
) -> DataFrame:
    """Validate a load and return rows of `rule`, `violations`, `passed` and `return_code`.

    If `find_compatibility_issues` reports any issues, they are returned without reading the history.
    Otherwise the result has one row per data rule, whether it passed or failed.
    """
    if issues := find_compatibility_issues(source, history.schema, spec):
        return create_local_df(
            history.sparkSession,
            [(issue.rule, issue.violations, False, REJECTED) for issue in issues],
            "rule string, violations bigint, passed boolean, return_code int",
        )
    return_code = F.when(F.greatest(*DATA_RULES) > 0, REJECTED).otherwise(ACCEPTED)
    return (
        compute_load_stats(source, history, spec, run_date)
        .withColumn("return_code", return_code)
        .unpivot("return_code", list(DATA_RULES), "rule", "violations")
        .select(
            "rule",
            "violations",
            (F.col("violations") == 0).alias("passed"),
            "return_code",
        )
    )


def earliest_run_date(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row with the earliest `run_date` the history allows, or null if any date is allowed."""
    closed_on = F.when(~spec.is_current(), F.date_add(spec.end_day(), 1))
    return history.agg(F.max(F.greatest(spec.start_day(), closed_on)).alias("run_date"))


def duplicate_current_keys(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return keys that have multiple current versions, with `current_rows`, `first_start` and `last_start`."""
    return (
        current_rows(history, spec)
        .groupBy(*columns(spec.keys))
        .agg(
            F.count("*").alias("current_rows"),
            F.min(column(spec.start)).alias("first_start"),
            F.max(column(spec.start)).alias("last_start"),
        )
        .filter(F.col("current_rows") > 1)
    )


def check_run_dates(
    history: DataFrame, spec: HistorySpec, runs: DataFrame
) -> DataFrame:
    """Add `latest_start`, `later_rows` and `passed` to planned runs that have a `run_date`.

    The history is aggregated to daily counts first, so the running sum is over calendar days.
    """
    starts = history.select(
        column(spec.start).alias("run_date"), F.lit(True).alias("is_start")
    )
    daily_counts = (
        starts.unionByName(runs.select("run_date"), allowMissingColumns=True)
        .filter(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(F.count_if("is_start").alias("starts"))
    )
    descending_window = Window.orderBy(F.desc("run_date"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_stats = daily_counts.select(
        "run_date",
        F.max(F.when(F.col("starts") > 0, F.col("run_date")))
        .over(unbounded_window)
        .alias("latest_start"),
        (F.sum("starts").over(descending_window) - F.col("starts")).alias("later_rows"),
    )
    return runs.join(date_stats, "run_date", "left").withColumn(
        "passed", F.col("later_rows") == 0
    )


def check_open_ends(
    history: DataFrame,
    spec: HistorySpec,
    sentinels: Sequence[date | None],
    run_date: date,
) -> DataFrame:
    """Evaluate candidate open-end sentinel dates against a history in a single scan.

    Returns one row per sentinel: `open_end`, the table's `latest_end`, `passed` (no version ends after
    the sentinel), `current_rows` under that sentinel, and `hidden_rows` (versions still valid on
    `run_date` that would no longer count as current).
    """
    latest_end = F.max(column(spec.end))

    def evaluate_sentinel(sentinel: date | None) -> Column:
        candidate_spec = HistorySpec(
            spec.keys, spec.start, spec.end, spec.flag, sentinel
        )
        date_checks = _date_violation_conditions(candidate_spec, run_date)
        return F.struct(
            date_literal(sentinel).alias("open_end"),
            latest_end.alias("latest_end"),
            (F.count_if(date_checks["end_after_open_end"]) == 0).alias("passed"),
            F.count_if(candidate_spec.is_current()).alias("current_rows"),
            F.count_if(date_checks["hidden_open_version"]).alias("hidden_rows"),
        )

    return history.agg(
        F.array(*map(evaluate_sentinel, sentinels)).alias("verdicts")
    ).select(F.inline("verdicts"))
