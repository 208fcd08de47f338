"""Procedure-style load entry point for schedulers and operators: takes string arguments, returns a report."""

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from dimledger.operators.structure import ValidationIssue, find_schema_issues
from dimledger.plans.load import RunReport, load, build_rejected_report, today
from dimledger.sources.catalog import UnknownTableError
from dimledger.sources.plain_tables import LayoutError, open_target
from dimledger.sources.tables import ConflictError, read_latest
from dimledger.spec import HistorySpec, Mode

# A procedure call with more key columns is treated as a user error. `load` itself has no limit.
MAX_KEYS = 5

_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

Found = TypeVar("Found")


def call_load(
    spark: SparkSession,
    source_table: str | None,
    target_table: str | None,
    key_columns: Sequence[str] | None,
    start_column: str | None = "start_date",
    end_column: str | None = "end_date",
    flag_column: str | None = "active_flag",
    refresh_type: str | None = "delta",
    run_date: str | None = None,
    open_end: str | None = "9999-12-31",
) -> RunReport:
    """Load any table into a published, Parquet or ORC history table, and report the outcome instead of raising.

    Names are case-insensitive, and table names may be qualified by database or by catalog and database.
    Any `refresh_type` other than "full" means delta. Dates are yyyy-MM-dd. `run_date` defaults to today in
    the session time zone. If `open_end` is None, open versions have a null end date. A rejected or failed
    call has return code -1, lists every issue and changes nothing.
    """
    required_args = {
        "source_table": source_table,
        "target_table": target_table,
        "key_columns": key_columns,
        "start_column": start_column,
        "end_column": end_column,
        "flag_column": flag_column,
        "refresh_type": refresh_type,
    }
    issues = [
        ValidationIssue("null_argument", f"{name} is null")
        for name, value in required_args.items()
        if value is None
    ]
    load_date = _parse_date("run_date", run_date, issues) if run_date else today(spark)
    open_end_date = (
        None if open_end is None else _parse_date("open_end", open_end, issues)
    )
    mode = Mode.as_typed(refresh_type or "")
    keys = [key or "" for key in key_columns or ()]
    spec = HistorySpec(
        keys, start_column or "", end_column or "", flag_column, open_end_date
    )
    if len(spec.keys) > MAX_KEYS:
        issues.append(
            ValidationIssue(
                "key_count", f"{len(spec.keys)} key columns are more than {MAX_KEYS}"
            )
        )

    try:
        source_df = _find(read_latest, spark, source_table, issues)
        target = _find(open_target, spark, target_table, issues)
        if source_df is not None and target is not None:
            issues += find_schema_issues(source_df.schema, target.latest().schema, spec)
        return (
            build_rejected_report(issues, load_date, mode)
            if issues
            else load(source_df, target, spec, load_date, mode)
        )
    except LayoutError as error:
        return build_rejected_report(
            [*issues, ValidationIssue("target_layout", str(error))], load_date, mode
        )
    except (PySparkException, Py4JJavaError, ConflictError, OSError) as error:
        return build_rejected_report(
            [*issues, ValidationIssue("execution_error", str(error))], load_date, mode
        )


def _parse_date(arg_name: str, text: str, issues: list[ValidationIssue]) -> date | None:
    if _ISO_DATE.fullmatch(text):
        with suppress(ValueError):
            return date.fromisoformat(text)
    issues.append(
        ValidationIssue("date_format", f"{arg_name} {text!r} is no yyyy-MM-dd date")
    )
    return None


def _find(
    open_table: Callable[[SparkSession, str], Found],
    spark: SparkSession,
    name: str | None,
    issues: list[ValidationIssue],
) -> Found | None:
    try:
        return None if name is None else open_table(spark, name)
    except UnknownTableError as error:
        issues.append(ValidationIssue("unknown_table", str(error)))
        return None
