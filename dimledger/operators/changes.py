"""Detect the changes a load would make without applying them.

The source must have one row per key. The history is not deduplicated, so if a key has multiple current
versions, the source row is compared with each of them.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import all_of, column, columns, pack
from dimledger.functions.comparison import is_distinct_from
from dimledger.operators.merge import ACTION, KEPT, UPDATED, merge_load
from dimledger.operators.versions import align_source, current_rows
from dimledger.spec import HistorySpec, Mode

CHANGE_TYPES = ("new", "changed", "corrected", "unchanged", "missing")


def new_rows(source: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return source rows with no current version, adding `kind` (new or reactivated) and `last_end_date`."""
    existing_keys = history.groupBy(*columns(spec.keys)).agg(
        F.max(spec.is_current()).alias("_is_open"),
        F.max(column(spec.end)).alias("last_end_date"),
    )
    kind = F.when(F.col("_is_open").isNull(), "new").otherwise("reactivated")
    return (
        source.join(existing_keys, list(spec.keys), "left")
        .filter(~F.col("_is_open").eqNullSafe(True))
        .select(*columns(source.columns), kind.alias("kind"), "last_end_date")
    )


def find_changed_rows(
    source: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return source rows that differ from a current version of their key."""
    return _filter_differing_rows(
        align_source(source, history, spec), current_rows(history, spec), spec
    )


def find_superseded_rows(
    source: DataFrame, history: DataFrame, spec: HistorySpec, run_date: date
) -> DataFrame:
    """Return current versions that a change would close. Those starting on `run_date` are overwritten instead."""
    closable = current_rows(history, spec).filter(~spec.starts_on(run_date))
    return _filter_differing_rows(closable, align_source(source, history, spec), spec)


def find_missing_rows(
    source: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return current versions whose key is missing from the source. A full refresh would close them."""
    missing = current_rows(history, spec).join(source, list(spec.keys), "left_anti")
    return missing.select(*columns(history.columns))


def _filter_differing_rows(
    df: DataFrame, others: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return rows of `df` that match a row in `others` by key but have different tracked values."""
    tracked = pack(spec.tracked(df.columns))
    others = others.select(pack(spec.keys).alias("_key"), tracked.alias("_state"))
    keys_match = all_of(column(key) == F.col("_key")[key] for key in spec.keys)
    return df.join(
        others,
        keys_match
        & is_distinct_from(tracked, F.col("_state"), others.schema["_state"].dataType),
        "left_semi",
    )


def _join_source_to_current(
    source: DataFrame, history: DataFrame, spec: HistorySpec, how: str
) -> DataFrame:
    """Join source rows to current versions, returning keys, start date and the `offered` and `current` structs."""
    keys = columns(spec.keys)
    tracked = pack(spec.tracked(history.columns))
    incoming = align_source(source, history, spec).select(
        *keys, tracked.alias("offered")
    )
    current = current_rows(history, spec).select(
        *keys, column(spec.start), tracked.alias("current")
    )
    return incoming.join(current, list(spec.keys), how)


def classify_changes(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> DataFrame:
    """Join source rows to current versions and assign each row a `change_type` from CHANGE_TYPES.

    The `offered` (source) and `current` structs hold each side's tracked columns, or null if that side is missing.
    """
    joined = _join_source_to_current(
        source, history, spec, "full" if Mode.parse(mode) is Mode.FULL else "left"
    )
    incoming = F.col("offered")
    current = F.col("current")
    change_type = (
        F.when(current.isNull(), "new")
        .when(incoming.isNull(), "missing")
        .when(
            ~is_distinct_from(incoming, current, joined.schema["current"].dataType),
            "unchanged",
        )
        .when(spec.starts_on(run_date), "corrected")
        .otherwise("changed")
    )
    return joined.withColumn("change_type", change_type)


def change_summary(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> DataFrame:
    """Return the `row_count` for each `change_type`, including zero counts."""
    counts = [
        F.count_if(F.col("change_type") == kind).alias(kind) for kind in CHANGE_TYPES
    ]
    classified = classify_changes(source, history, spec, run_date, mode)
    return classified.agg(*counts).unpivot(
        [], list(CHANGE_TYPES), "change_type", "row_count"
    )


def find_changed_columns(
    source: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the key, start date and `column_name` of each value that differs between source and current version."""
    joined = _join_source_to_current(source, history, spec, "inner")
    changed_names = [
        F.when(
            is_distinct_from(
                F.col("offered")[field.name],
                F.col("current")[field.name],
                field.dataType,
            ),
            field.name,
        )
        for field in joined.schema["current"].dataType
    ]
    return (
        joined.filter(
            is_distinct_from(
                F.col("offered"), F.col("current"), joined.schema["current"].dataType
            )
        )
        .select(
            *columns([*spec.keys, spec.start]),
            F.explode(F.array(*changed_names)).alias("column_name")
        )
        .filter(F.col("column_name").isNotNull())
    )


def change_set(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> DataFrame:
    """Return the versions that a load would open and close, ready for a MERGE on key and start date.

    `merge_action` is "update" if the history has a row with that key and start date, otherwise "insert".
    """
    return (
        merge_load(source, history, spec, run_date, mode)
        .filter(F.col(ACTION) != KEPT)
        .withColumn(
            "merge_action",
            F.when(F.col(ACTION) == UPDATED, "update").otherwise("insert"),
        )
        .drop(ACTION)
    )


def preview_changes(changes: DataFrame, spec: HistorySpec, size: int = 10) -> DataFrame:
    """Return the first `size` rows by key and start date, numbered in `row_no`. Uses a per-partition top-k."""
    sort_cols = columns([*spec.keys, spec.start])
    row_no = F.row_number().over(Window.orderBy(*sort_cols))
    return changes.orderBy(*sort_cols).limit(size).select(row_no.alias("row_no"), "*")
