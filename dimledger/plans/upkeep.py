"""Maintenance jobs that modify a history table outside of loads. Each is published atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from dimledger.functions.columns import (
    any_of,
    column,
    columns,
    resolve_column_name,
    pack,
)
from dimledger.functions.days import date_literal
from dimledger.functions.schemas import build_lossy_cast_checks
from dimledger.operators import maintenance
from dimledger.operators.backfill import splice
from dimledger.operators.merge import ACTION, KEPT, join_on_version_key, upsert
from dimledger.operators.screening import LOAD, find_duplicate_keys, screen_rows
from dimledger.sources.folders import materialize, new_work_folder, scratch_folder
from dimledger.sources.tables import PART_COLUMN, Table, retry_on_conflict
from dimledger.spec import HistorySpec

log = logging.getLogger(__name__)


def _mutability_label(spec: HistorySpec) -> Column:
    """Build a partition label separating versions a load may still change, including those dropped on their start date."""
    return F.when(spec.is_current() | ~spec.has_days(), "live").otherwise("settled")


def _rewrite_history(
    history: Table, spec: HistorySpec, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite a history table, partitioning closed versions separately for efficient loads. Returns the replaced rows."""
    release = history.rewrite(transform, part=_mutability_label(spec))
    return history.read(history.release(release.number - 1))


def save_history(df: DataFrame, name: str, spec: HistorySpec) -> Table:
    """Save versions as the history table `name`."""
    table = Table.create(df.sparkSession, name, df.schema)
    _rewrite_history(table, spec, lambda _: df)
    return table


def save_rows(df: DataFrame, name: str) -> Table:
    """Save a DataFrame as the table `name`."""
    table = Table.create(df.sparkSession, name, df.schema)
    table.rewrite(lambda _: df)
    return table


def compact_history(history: Table, spec: HistorySpec) -> DataFrame:
    """Compact a history table. Returns its new versions with a `versions_joined` column, which is not stored."""
    attempt_results = []

    def compact_and_materialize(df: DataFrame) -> DataFrame:
        attempt_results.append(
            materialize(
                maintenance.compact(df, spec),
                new_work_folder(history.spark, "compacted"),
            )
        )
        return attempt_results[-1]

    _rewrite_history(history, spec, compact_and_materialize)
    return attempt_results[-1]


def repair_history(
    corrupt_df: DataFrame,
    spec: HistorySpec,
    name: str,
    quarantine: str,
    open_from: date,
    tiebreakers: Sequence[str],
) -> Table:
    """Save a repaired copy of a corrupt history as `name`, after writing the dropped rows to `quarantine`."""
    repaired_df, dropped_df = maintenance.repair(
        corrupt_df, spec, open_from, tiebreakers
    )
    save_rows(dropped_df, quarantine)
    return save_history(repaired_df, name, spec)


def roll_back_history(history: Table, spec: HistorySpec, cutoff_date: date) -> Row:
    """Roll back the loads dated after `cutoff_date`. Returns the counts of `removed` and `reopened` versions."""
    previous_df = _rewrite_history(
        history, spec, lambda df: maintenance.roll_back(df, spec, cutoff_date)
    )
    counts = maintenance.count_rollback_changes(previous_df, spec, cutoff_date).first()
    log.info(
        "%s: %d versions removed, %d reopened",
        history.name,
        counts.removed,
        counts.reopened,
    )
    return counts


def migrate_open_end(
    history: Table, spec: HistorySpec, open_end: date | None
) -> HistorySpec:
    """Set a new open-end sentinel on all current versions. Returns the spec to use for subsequent loads."""
    new_spec = HistorySpec(spec.keys, spec.start, spec.end, spec.flag, open_end)
    _rewrite_history(
        history, new_spec, lambda df: maintenance.change_open_end(df, spec, open_end)
    )
    return new_spec


def splice_history(history: Table, states_df: DataFrame, spec: HistorySpec) -> None:
    """Backfill a history table with backdated states."""
    _rewrite_history(history, spec, lambda df: splice(df, states_df, spec))


def upsert_versions(
    history: Table, versions_df: DataFrame, spec: HistorySpec, quarantine: str
) -> DataFrame:
    """Upsert prebuilt versions into a history table. Returns all its rows with their `merge_action`.

    Identical incoming rows are deduplicated. Rows with a missing key, or with conflicting values for the
    same key and start date, go to the `quarantine` table. Only folders containing a match are rewritten.
    """

    def attempt_upsert(valid_df: DataFrame) -> DataFrame:
        base = history.latest()
        affected_folders = history.folders_with(
            base, lambda df: join_on_version_key(df, valid_df, spec, "left_semi")
        )
        merged_df = upsert(
            history.read(replace(base, folders=affected_folders)), valid_df, spec
        )
        written = history.write(
            merged_df, base, F.concat_ws("-", ACTION, _mutability_label(spec))
        )
        history.publish_written(base.replacing(affected_folders, written), written)

        unaffected_df = history.read(
            replace(
                base, folders=sorted({*base.folders} - {*affected_folders}), origin=None
            )
        )
        rewritten_df = history.read_parts(
            replace(base, folders=written.folders, origin=None)
        )
        labelled_df = rewritten_df.unionByName(
            unaffected_df.withColumn(PART_COLUMN, F.lit(KEPT))
        )
        return labelled_df.withColumn(
            "merge_action", F.substring_index(PART_COLUMN, "-", 1)
        ).drop(PART_COLUMN)

    with scratch_folder(history.spark, "screened") as scratch:
        screened_df = materialize(
            screen_rows(versions_df, spec.keys, within=[spec.start]), scratch
        )
        is_valid = F.col("verdict") == LOAD
        save_rows(screened_df.filter(~is_valid), quarantine)
        return retry_on_conflict(lambda: attempt_upsert(screened_df.filter(is_valid)))


def add_column(table: Table, field: StructField) -> None:
    """Add a column if it does not exist. Existing rows read it as null, and no data files are rewritten."""
    _evolve_schema(
        table, field, F.lit(False), lambda df: df.withColumn(field.name, F.lit(None))
    )


def add_tracked_column(
    history: Table, field: StructField, values_df: DataFrame, spec: HistorySpec
) -> None:
    """Add a column to a history table if it does not exist, without creating a new version for every key.

    Current versions are backfilled by key from `values_df`, so the next load detects no change in the
    column. All other versions get null, and folders without a current version are not rewritten.
    """
    values_df = values_df.select(*columns([*spec.keys, field.name])).distinct()

    def backfill_column(df: DataFrame) -> DataFrame:
        if not find_duplicate_keys(values_df, spec.keys).isEmpty():
            raise ValueError(f"a key has several values for {field.name}")
        current_df = df.filter(spec.is_current()).join(
            values_df, list(spec.keys), "left"
        )
        return current_df.unionByName(
            df.filter(~spec.is_current()), allowMissingColumns=True
        )

    _evolve_schema(history, field, spec.is_current(), backfill_column)


def _evolve_schema(
    table: Table,
    field: StructField,
    needs_value: Column,
    backfill: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a field to the schema and backfill the folders matching `needs_value` in a single release."""

    def attempt_schema_change() -> None:
        base = table.latest()
        if resolve_column_name(field.name, base.schema.names):
            return
        evolved_release = replace(
            base, schema_json=base.declared_schema.add(field).json()
        )
        affected_folders = table.folders_with(base, needs_value)
        label = F.when(needs_value, "filled").otherwise("unfilled")
        written = table.write(
            backfill(table.read(replace(base, folders=affected_folders))),
            evolved_release,
            label,
        )
        table.publish_written(
            evolved_release.replacing(affected_folders, written), written
        )

    retry_on_conflict(attempt_schema_change)


def quarantine_overflow_rows(
    source_df: DataFrame, history: Table, quarantine: str
) -> DataFrame:
    """Return the source rows whose numeric values fit the history's narrower types. Write the rest to `quarantine`."""
    is_lossy = any_of(
        build_lossy_cast_checks(source_df.schema, history.latest().schema).values()
    )
    save_rows(source_df.filter(is_lossy), quarantine)
    return source_df.filter(~is_lossy)


def add_placeholders(
    history: Table, facts_df: DataFrame, spec: HistorySpec, day_col: Column
) -> int:
    """Add a placeholder version for each fact key missing from the history, and return the number added.

    Existing versions are not rewritten.
    """

    def attempt_append() -> int:
        base = history.latest()
        placeholders_df = maintenance.build_placeholder_versions(
            facts_df, history.read(base), spec, day_col
        )
        written = history.write(placeholders_df, base)
        history.publish_written(
            base.next(folders=[*base.folders, *written.folders]), written
        )
        return history.read(base.next(folders=written.folders, origin=None)).count()

    added_count = retry_on_conflict(attempt_append)
    log.info("%s: %d placeholder versions added", history.name, added_count)
    return added_count


def archive_history(
    history: Table, archive: Table, spec: HistorySpec, cutoff_date: date
) -> None:
    """Move versions that ended before `cutoff_date` to an archive table partitioned by end year.

    The archive is published first and skips versions it already contains, so a failure between the two
    commits loses no data and a rerun creates no duplicates.
    """
    end_col = column(spec.end)
    should_archive = ~spec.is_current() & (end_col < date_literal(cutoff_date))
    version_key = pack([*spec.keys, spec.start]).alias("_identity")

    def move_to_archive(df: DataFrame) -> DataFrame:
        expired_df = df.filter(should_archive).select("*", version_key)
        archive.append(
            expired_df.join(
                archive.read().select(version_key), "_identity", "left_anti"
            ),
            part=F.year(end_col),
        )
        return df.filter(~should_archive)

    _rewrite_history(history, spec, move_to_archive)
