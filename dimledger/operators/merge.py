"""Merge a load into an SCD Type 2 history.

What happens to a key on run date D:

    in source   current version        effect
    yes         none                   a version opens on D
    yes         equal                  nothing
    yes         different              it ends on D - 1 and a version opens on D
    no          any, in a delta load   nothing
    no          any, in a full load    it ends on D - 1, even if it started on D

A version that opens on D replaces any row of its key that starts on D, closed or not. A second
load on the same day therefore corrects the first instead of adding history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import all_of, column, columns, pack, unpack_struct
from dimledger.functions.comparison import is_distinct_from
from dimledger.functions.schemas import align
from dimledger.operators.structure import validate_schema
from dimledger.operators.versions import align_source, close_versions, open_versions
from dimledger.spec import HistorySpec, Mode

# The column that records the merge action for each output row, and its values.
ACTION = "_action"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

# An unchanged source row or an overwritten history row. Excluded from the result.
_DISCARDED = "discarded"

# The `_role` of a row in a load: opened and closed again on the run date, current, or from the source.
_DROPPED, _CURRENT, _OFFERED = range(3)


def apply_load(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> DataFrame:
    """Return the full history after loading `source`. Lazy: only the schema is validated, not the rows."""
    return merge_load(source, history, spec, run_date, mode).drop(ACTION)


def merge_load(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> DataFrame:
    """Merge `source` into the history like `apply_load`, keeping the ACTION column.

    Source rows and the versions they may affect are shuffled once by key, and window functions assign
    each row's action. Validated input has at most three such rows per key. Older versions skip the shuffle.
    """
    validate_schema(source.schema, history.schema, spec)
    spec = spec.resolve(history.columns)
    incoming = open_versions(align_source(source, history, spec), spec, run_date)
    merge_rows, unaffected = _prepare_merge_rows(incoming, history, spec, run_date)

    is_source = F.col("_role") == _OFFERED
    is_current = F.col("_role") == _CURRENT
    by_key = spec.by_key()
    starts_on_run_date = spec.starts_on(run_date)
    source_state = F.col("_wanted")
    is_outdated = F.when(
        source_state.isNull(), Mode.parse(mode) is Mode.FULL
    ).otherwise(
        is_distinct_from(
            F.col("_state"), source_state, merge_rows.schema["_state"].dataType
        )
    )
    with_source_state = merge_rows.withColumn(
        "_wanted", F.max_by("_state", F.when(is_source, 1)).over(by_key)
    )
    flagged = with_source_state.withColumn(
        "_outdated", is_current & is_outdated
    ).withColumns(
        {
            "_in_source": F.bool_or(is_source).over(by_key),
            "_has_current": F.bool_or(is_current).over(by_key),
            "_has_outdated": F.bool_or("_outdated").over(by_key),
            "_day_taken": F.bool_or(~is_source & starts_on_run_date).over(by_key),
        }
    )

    opens_version = F.col("_in_source") & (
        ~F.col("_has_current") | F.col("_has_outdated")
    )
    action = (
        F.when(is_source & opens_version, _opening_action(F.col("_day_taken")))
        .when(is_source | (opens_version & starts_on_run_date), _DISCARDED)
        .when(F.col("_outdated"), UPDATED)
        .otherwise(KEPT)
    )
    return _apply_merge_actions(
        flagged.withColumn(ACTION, action), unaffected, spec, run_date
    )


def merge_daily_loads(
    states: DataFrame, history: DataFrame, spec: HistorySpec, first_day: date
) -> DataFrame:
    """Merge one delta load per day in a single shuffle and return the history with the ACTION column.

    `states` holds the business columns and, in the start column, their load date: one row per key
    and day, none before `first_day`. The history must pass validation for `first_day`.
    """
    spec = spec.resolve(history.columns)
    incoming = align(open_versions(states, spec, column(spec.start)), history.schema)
    merge_rows, unaffected = _prepare_merge_rows(incoming, history, spec, first_day)

    is_source = F.col("_role") == _OFFERED
    is_current = F.col("_role") == _CURRENT

    # Sort by role so that a key's current version directly precedes its first source row.
    window = spec.by_key().orderBy("_role", "_day")
    changes = (
        merge_rows.withColumn("_day", F.when(is_source, column(spec.start)))
        .withColumn(
            "_before",
            F.when(
                F.lag("_role").over(window) != _DROPPED, F.lag("_state").over(window)
            ),
        )
        .filter(
            ~is_source
            | is_distinct_from(
                F.col("_state"), F.col("_before"), merge_rows.schema["_state"].dataType
            )
        )
        .withColumns(
            {
                "_next_day": F.lead("_day").over(window),
                "_first_change": F.min("_day").over(spec.by_key()),
                "_day_taken": F.bool_or(~is_source & spec.starts_on(first_day)).over(
                    spec.by_key()
                ),
            }
        )
    )
    action = (
        F.when(
            is_source, _opening_action(F.col("_day_taken") & spec.starts_on(first_day))
        )
        .when(column(spec.start) == F.col("_first_change"), _DISCARDED)
        .when(is_current & F.col("_next_day").isNotNull(), UPDATED)
        .otherwise(KEPT)
    )
    next_day = F.col("_next_day")
    with_actions = close_versions(
        changes.withColumn(ACTION, action),
        spec,
        next_day,
        is_source & next_day.isNotNull(),
    )
    return _apply_merge_actions(with_actions, unaffected, spec, next_day)


def _opening_action(overwrites: Column) -> Column:
    return F.when(overwrites, UPDATED).otherwise(INSERTED)


def _prepare_merge_rows(
    incoming: DataFrame, history: DataFrame, spec: HistorySpec, day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to merge for a load on `day` and the versions that it cannot affect.

    Each row to merge has a `_role`, and its tracked columns packed into the `_state` struct.
    """
    projection = [
        *columns([*spec.keys, *spec.audit]),
        pack(spec.tracked(history.columns)).alias("_state"),
    ]
    is_current = spec.is_current()
    may_change = is_current | spec.starts_on(day)
    existing = history.filter(may_change).select(
        *projection, F.when(is_current, _CURRENT).otherwise(_DROPPED).alias("_role")
    )
    return existing.unionByName(
        incoming.select(*projection, F.lit(_OFFERED).alias("_role"))
    ), history.filter(~may_change)


def _apply_merge_actions(
    merge_rows: DataFrame,
    unaffected: DataFrame,
    spec: HistorySpec,
    closed_on: date | Column,
) -> DataFrame:
    """Drop discarded rows, close updated current versions and restore the history's columns."""
    should_close = (F.col("_role") == _CURRENT) & (F.col(ACTION) == UPDATED)
    merged = close_versions(
        merge_rows.filter(F.col(ACTION) != _DISCARDED), spec, closed_on, should_close
    )
    tracked = unpack_struct(F.col("_state"), spec.tracked(unaffected.columns))
    return unaffected.withColumn(ACTION, F.lit(KEPT)).unionByName(
        merged.select(*columns([*spec.keys, *spec.audit]), *tracked, ACTION)
    )


def upsert(history: DataFrame, versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Upsert `versions` into the history on key and start date, adding the ACTION column.

    Closed versions match too, and the start date comparison is null-safe. `versions` must be unique by
    key and start date.
    """
    spec = spec.resolve(history.columns)
    incoming = align(versions, history.schema)
    action = _opening_action(F.col("_other").isNotNull())
    unaffected = join_on_version_key(history, incoming, spec, "left_anti").withColumn(
        ACTION, F.lit(KEPT)
    )
    return unaffected.unionByName(
        join_on_version_key(incoming, history, spec, "left")
        .withColumn(ACTION, action)
        .drop("_other")
    )


def join_on_version_key(
    versions: DataFrame, others: DataFrame, spec: HistorySpec, how: str
) -> DataFrame:
    """Join `versions` to `others` on key and start date, exposing the right-side join key as the `_other` struct."""
    other = F.col("_other")
    same_key = all_of(column(key) == other[key] for key in spec.keys)
    version_keys = others.select(pack([*spec.keys, spec.start]).alias("_other"))
    return versions.join(
        version_keys, same_key & column(spec.start).eqNullSafe(other[spec.start]), how
    )
