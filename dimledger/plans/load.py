"""The load job: validate, merge, publish, report.

A load writes immutable ("settled") versions to one folder and shards mutable ("live") versions, which
later loads may still change, by key. Its release records these folders as validated. The next load
skips the settled folders, and a delta load reads only the shards for its own keys; all other folders
are carried over. Folders written by other jobs are scanned once, which Parquet statistics make cheap.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger.functions.columns import column, columns
from dimledger.functions.days import date_literal
from dimledger.functions.schemas import align, pad_char_columns
from dimledger.operators.merge import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    merge_daily_loads,
    merge_load,
)
from dimledger.operators.structure import ValidationIssue
from dimledger.operators.validation import (
    ACCEPTED,
    REJECTED,
    is_in_load_scope,
    find_data_issues,
    earliest_run_date,
    find_compatibility_issues,
    compute_load_stats,
)
from dimledger.sources.plain_tables import PlainTable, open_target
from dimledger.sources.shards import is_shard, build_shard_filter, shard_label
from dimledger.sources.tables import (
    ValidatedPartitions,
    WriteOffset,
    Release,
    Table,
    Written,
    read_latest,
    retry_on_conflict,
)
from dimledger.spec import HistorySpec, Mode

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "return_code int, message string, run_date date, mode string, "
    "source_rows bigint, rows_inserted bigint, rows_updated bigint"
)

# The keys of a delta are broadcast only if they fit these limits, as measured during validation.
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 64
_MAX_BROADCAST_KEY_RATIO = 0.05


@dataclass(frozen=True)
class RunReport:
    """The outcome of a load. Both closed and overwritten versions count as updates."""

    return_code: int
    message: str
    run_date: date | None = None
    mode: Mode | None = None
    source_rows: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0

    @property
    def accepted(self) -> bool:
        """Whether the load passed all checks."""
        return self.return_code == ACCEPTED

    def to_json(self) -> str:
        """Serialize the report as a single line of JSON."""
        return json.dumps(asdict(self), default=str)


def build_rejected_report(
    issues: Sequence[ValidationIssue],
    run_date: date | None = None,
    mode: Mode | None = None,
) -> RunReport:
    """Build the report for a load rejected because of the given validation issues."""
    return RunReport(REJECTED, "; ".join(map(str, issues)), run_date, mode)


def _build_accepted_report(
    run_date: date, mode: Mode, source_rows: int, inserted: int = 0, updated: int = 0
) -> RunReport:
    message = f"run date {run_date}: {inserted} rows inserted, {updated} rows updated"
    return RunReport(ACCEPTED, message, run_date, mode, source_rows, inserted, updated)


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been validated and written but is not visible to readers until published."""

    table: Table | PlainTable
    base: Release
    report: RunReport
    written: Written | None = None
    replaced: Sequence[str] = ()
    layout: str = ""

    def publish(self, offset: WriteOffset | None = None) -> RunReport:
        """Commit the load. Raises ConflictError if the table has changed since validation.

        A rejected or no-op load commits nothing unless there is an `offset` to record.
        Post-commit errors do not fail the load; they are appended to the report message as a warning.
        """
        report, warning = self.report, None
        report_entry = {**asdict(report), "run_id": offset and offset.position}
        if self.written:
            release = self.base.replacing(
                self.replaced, self.written, offset, report=report_entry
            )
            validated = ValidatedPartitions(
                self.layout, report.run_date.isoformat(), release.folders
            )
            warning = self.table.publish_written(
                replace(release, checked=validated), self.written
            )
        elif offset:
            warning = self.table.publish(self.base.next(offset, report_entry))
        log.log(
            logging.INFO if report.accepted else logging.WARNING,
            "%s: %s",
            self.table.name,
            report,
        )
        return (
            replace(report, message=f"{report.message}; warning: {warning}")
            if warning
            else report
        )


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def load_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    spec: HistorySpec,
    run_date: date | None = None,
    mode: str = Mode.DELTA,
) -> RunReport:
    """Run `load` by table name, from any table into a published, Parquet or ORC table. `run_date` defaults to today."""
    source_df = read_latest(spark, source_table)
    target = open_target(spark, target_table)
    return load(source_df, target, spec, run_date or today(spark), mode)


def load(
    source_df: DataFrame,
    table: Table | PlainTable,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> RunReport:
    """Atomically load a staging DataFrame into a history table.

    If a concurrent writer publishes first, validation and merge are retried against the new release.
    The source is read twice, once to validate and once to merge, and must return the same rows both times.
    """
    return retry_on_conflict(
        lambda: stage_load(source_df, table, spec, run_date, mode).publish()
    )


def stage_load(
    source_df: DataFrame,
    table: Table | PlainTable,
    spec: HistorySpec,
    run_date: date,
    mode: str = Mode.DELTA,
) -> StagedLoad:
    """Run a load without publishing it. Rows are read only if the schemas are compatible, and written only if valid."""
    mode, base = Mode.parse(mode), table.latest()
    if issues := find_compatibility_issues(source_df, base.schema, spec):
        return StagedLoad(table, base, build_rejected_report(issues, run_date, mode))

    source_df = _cast_to_target_types(source_df, base, spec)
    pruned_release = _prune_to_load_scope(
        table, base, spec, run_date, source_df if mode is Mode.DELTA else None
    )
    history_df = table.read_for_merge(pruned_release)
    stats = compute_load_stats(source_df, history_df, spec, run_date).first()
    if issues := find_data_issues(stats):
        return StagedLoad(
            table,
            base,
            replace(
                build_rejected_report(issues, run_date, mode),
                source_rows=stats.source_rows,
            ),
        )

    noop_load = StagedLoad(
        table, base, _build_accepted_report(run_date, mode, stats.source_rows)
    )
    if mode is Mode.DELTA and stats.source_rows == 0:
        return noop_load
    source_df = _match_history_buckets(source_df, base)
    if mode is Mode.DELTA and _can_broadcast_keys(stats):
        merged_df = _merge_small_delta(source_df, history_df, spec, run_date)
    else:
        merged_df = merge_load(source_df, history_df, spec, run_date, mode)
    if (
        _is_likely_rerun(noop_load)
        and merged_df.filter(F.col(ACTION) != KEPT).isEmpty()
    ):
        return noop_load
    return _write(
        noop_load,
        merged_df,
        pruned_release,
        spec,
        max(stats.current_rows, stats.source_rows),
    )


def load_daily_states(
    states_df: DataFrame,
    table: Table,
    spec: HistorySpec,
    on_reject: Callable[[Column, str], None] = lambda is_rejected, reason: None,
    offset: WriteOffset | None = None,
) -> RunReport:
    """Load multiple days in a single merge, equivalent to running one delta load per day in order.

    `states_df` must hold the business columns plus the day in the start column, with one row per key and
    day; otherwise the whole batch is rejected. Days too early for the history are rejected, just as their
    individual loads would be, so reruns are idempotent. Rejections appear in the report, and `on_reject`
    is called with a predicate matching the rejected rows and the reason before anything is published.
    """

    def reject_batch(
        issues: Sequence[ValidationIssue], last_day: date | None = None
    ) -> RunReport:
        report = build_rejected_report(issues, last_day, Mode.DELTA)
        on_reject(F.lit(True), report.message)
        return StagedLoad(table, table.latest(), report).publish(offset)

    day_col = column(spec.start)
    release = table.latest()
    if issues := find_compatibility_issues(
        states_df.drop(day_col), release.schema, spec
    ):
        return reject_batch(issues)
    states_df = pad_char_columns(states_df, release.declared_schema)
    first_day, last_day, source_rows, distinct_count = states_df.agg(
        F.min(day_col),
        F.max(day_col),
        F.count("*"),
        F.count_distinct(day_col, *columns(spec.keys)),
    ).first()
    if invalid_count := source_rows - distinct_count:
        issue = ValidationIssue(
            "source_key",
            f"{invalid_count} states lack or repeat their key and day",
            invalid_count,
        )
        return reject_batch([issue], last_day)
    if not source_rows:
        return RunReport(ACCEPTED, "no days to load", mode=Mode.DELTA)

    def attempt_load() -> RunReport:
        base = table.latest()
        pruned_release = _prune_to_load_scope(
            table, base, spec, first_day, _cast_to_target_types(states_df, base, spec)
        )
        history_df = table.read_for_merge(pruned_release)
        clamped_run_date = F.least(
            F.greatest("run_date", date_literal(first_day)), date_literal(last_day)
        )
        (from_day,) = (
            earliest_run_date(history_df, spec).select(clamped_run_date).first()
        )
        stats = compute_load_stats(
            states_df.limit(0), history_df, spec, from_day
        ).first()
        if issues := find_data_issues(stats):
            return reject_batch(issues, last_day)
        is_too_early = day_col < date_literal(from_day)
        merged_df = merge_daily_loads(
            _match_history_buckets(states_df.filter(~is_too_early), base),
            history_df,
            spec,
            from_day,
        )
        noop_load = StagedLoad(
            table, base, _build_accepted_report(last_day, Mode.DELTA, source_rows)
        )
        staged = _write(noop_load, merged_df, pruned_release, spec, stats.current_rows)
        if from_day > first_day:
            reason = f"the days before {from_day} are too early for the history"
            on_reject(is_too_early, reason)
            staged = replace(
                staged,
                report=replace(
                    staged.report, message=f"{staged.report.message}; {reason}"
                ),
            )
        return staged.publish(offset)

    return retry_on_conflict(attempt_load)


def _cast_to_target_types(
    source_df: DataFrame, base: Release, spec: HistorySpec
) -> DataFrame:
    """Cast the business columns to the target types so they compare and hash like the stored values."""
    business_schema = StructType(
        [base.schema[name] for name in spec.business(base.schema.names)]
    )
    return pad_char_columns(align(source_df, business_schema), base.declared_schema)


def _spec_signature(base: Release, spec: HistorySpec) -> str:
    return repr(spec.resolve(base.schema.names))


def _prune_to_load_scope(
    table: Table | PlainTable,
    base: Release,
    spec: HistorySpec,
    run_date: date,
    delta_df: DataFrame | None,
) -> Release:
    """Prune a release to the folders a load must validate and may change. `delta_df` is None for a full refresh."""
    validated = base.checked
    is_still_valid = (
        validated
        and validated.layout == _spec_signature(base, spec)
        and validated.run_date <= run_date.isoformat()
    )
    validated_folders = set(validated.folders) if is_still_valid else set()
    live_shards = [
        folder
        for folder in base.folders
        if folder in validated_folders and is_shard(folder)
    ]
    unvalidated_folders = [
        folder for folder in base.folders if folder not in validated_folders
    ]
    if len(base.folders) > 1:
        unvalidated_folders = table.folders_with(
            replace(base, folders=unvalidated_folders), is_in_load_scope(spec, run_date)
        )
    if delta_df is not None and len(live_shards) > 1 and not unvalidated_folders:
        live_shards = list(filter(build_shard_filter(delta_df, spec.keys), live_shards))
    return replace(base, folders=[*live_shards, *unvalidated_folders])


def _match_history_buckets(source_df: DataFrame, base: Release) -> DataFrame:
    """Repartition a validated source to match the history's buckets, if any, to avoid shuffling the history."""
    return base.buckets.distribute(source_df) if base.is_in_buckets else source_df


def _can_broadcast_keys(stats: Row) -> bool:
    estimated_bytes = stats.source_key_bytes + stats.source_rows * _BYTES_PER_HASH_ENTRY
    return (
        estimated_bytes <= BROADCAST_KEY_BYTES
        and stats.source_rows <= stats.current_rows * _MAX_BROADCAST_KEY_RATIO
    )


def _merge_small_delta(
    source_df: DataFrame, history_df: DataFrame, spec: HistorySpec, run_date: date
) -> DataFrame:
    """Merge like `merge_load`, but broadcast the delta's keys so only matching versions are shuffled."""
    keys_df = F.broadcast(source_df.select(*columns(spec.keys)))
    matched_df, unmatched_df = (
        history_df.join(keys_df, list(spec.keys), how)
        for how in ("left_semi", "left_anti")
    )
    return merge_load(source_df, matched_df, spec, run_date).unionByName(
        unmatched_df.withColumn(ACTION, F.lit(KEPT))
    )


def _is_likely_rerun(staged: StagedLoad) -> bool:
    """Return whether the last load had the same date, mode and row count, making a pre-write change check worthwhile."""
    last_report = staged.base.report or {}
    report = staged.report
    current_run = {
        "run_date": str(report.run_date),
        "mode": report.mode,
        "source_rows": report.source_rows,
    }
    return current_run.items() <= last_report.items()


def _write(
    noop_load: StagedLoad,
    merged_df: DataFrame,
    replaced: Release,
    spec: HistorySpec,
    n_keys: int,
) -> StagedLoad:
    """Write a merge result and count its changes in the same pass. Discard the output if nothing changed.

    Bucketing already splits the live versions into files, so a bucketed table keeps them in one shard.
    """
    base = noop_load.base
    report = noop_load.report
    observation = Observation()
    metrics = [
        F.count_if(F.col(ACTION) == action).alias(action)
        for action in (INSERTED, UPDATED)
    ]
    shard = shard_label(
        merged_df, spec.keys, 0 if base.buckets else n_keys, base.folders
    )
    partition_label = F.when(
        is_in_load_scope(spec, report.run_date), F.concat(F.lit("live-"), shard)
    ).otherwise("settled")
    written = noop_load.table.write(
        merged_df.observe(observation, *metrics),
        base,
        partition_label,
        base.is_in_buckets,
    )
    inserted = observation.get[INSERTED]
    updated = observation.get[UPDATED]
    if not (inserted or updated):
        written.root.remove()
        return noop_load
    report = _build_accepted_report(
        report.run_date, report.mode, report.source_rows, inserted, updated
    )
    return replace(
        noop_load,
        report=report,
        written=written,
        replaced=replaced.folders,
        layout=_spec_signature(base, spec),
    )
