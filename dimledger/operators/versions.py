"""Select, open and close SCD Type 2 versions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger.functions.columns import column
from dimledger.functions.days import date_literal
from dimledger.functions.fingerprint import row_fingerprint
from dimledger.functions.schemas import align
from dimledger.spec import ACTIVE, INACTIVE, HistorySpec


def current_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the current versions. The filter is pushed down to the Parquet scan."""
    return history.filter(spec.is_current())


def align_source(source: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Align the source to the order, casing and types of the history's business columns."""
    return align(
        source,
        StructType([history.schema[name] for name in spec.business(history.columns)]),
    )


def open_versions(df: DataFrame, spec: HistorySpec, start: date | Column) -> DataFrame:
    """Set the audit columns to mark rows as current versions effective from `start`."""
    start_col = start if isinstance(start, Column) else date_literal(start)
    return df.withColumns(
        dict(zip(spec.audit, (start_col, date_literal(spec.open_end), F.lit(ACTIVE))))
    )


def close_versions(
    versions: DataFrame,
    spec: HistorySpec,
    run_date: date | Column,
    where: Column | None = None,
) -> DataFrame:
    """End-date versions matching `where` (all by default) to the day before `run_date`."""
    if isinstance(run_date, Column):
        end = F.date_sub(run_date, 1)
    else:
        end = date_literal(run_date - timedelta(days=1))
    return _set_end(
        versions, spec, end, INACTIVE, F.lit(True) if where is None else where
    )


def reopen_versions(versions: DataFrame, spec: HistorySpec, where: Column) -> DataFrame:
    """Make the versions matching `where` current again."""
    return _set_end(versions, spec, date_literal(spec.open_end), ACTIVE, where)


def _set_end(
    versions: DataFrame, spec: HistorySpec, end: Column, flag: str, where: Column
) -> DataFrame:
    spec = spec.resolve(versions.columns)
    updates = {spec.end: end} | ({spec.flag: F.lit(flag)} if spec.flag else {})
    return versions.withColumns(
        {
            name: F.when(where, value).otherwise(column(name))
            for name, value in updates.items()
        }
    )


def with_fingerprint(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `fingerprint`, a hash of the business columns only."""
    return df.withColumn(
        "fingerprint", row_fingerprint(df.schema, spec.business(df.columns))
    )


def number_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `version_no`, `version_count` and the surrogate `version_key` to every version.

    The surrogate key is a hash of the business key and start date, so it needs no sequence and stays
    stable across reruns, corrections and end-dating.
    """
    spec = spec.resolve(history.columns)
    window = spec.by_start()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = history.withColumns(
        {
            "version_no": F.row_number().over(window),
            "version_count": F.count("*").over(unbounded_window).cast("int"),
        }
    )
    return numbered.withColumn(
        "version_key", row_fingerprint(history.schema, [*spec.keys, spec.start])
    )
