"""Resumable processing of a backlog of dated batches, with a durable run log."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dimledger.operators.screening import LOAD, screen_rows
from dimledger.operators.structure import ValidationIssue
from dimledger.plans.load import (
    REPORT_SCHEMA,
    StagedLoad,
    build_rejected_report,
    stage_load,
)
from dimledger.sources.folders import materialize, new_work_folder
from dimledger.sources.tables import WriteOffset, Table, retry_on_conflict
from dimledger.spec import HistorySpec, Mode

_RUN_SEQUENCE_KEY = "runs"


def store_batches(df: DataFrame, batches: Table) -> None:
    """Overwrite the batches table, partitioning by `run_id` so each run reads only its own partition."""
    batches.rewrite(lambda _: df, part=F.col("run_id"))


def read_batch(batches: Table, run_id: int) -> DataFrame:
    """Read the business columns of the batch for `run_id`."""
    return batches.read_labels([str(run_id)]).drop("run_id")


def screen_batches(
    df: DataFrame, spec: HistorySpec, batches: Table, quarantine: Table
) -> DataFrame:
    """Deduplicate and store each run's valid rows, and quarantine rows with null or conflicting keys.

    Returns every distinct row with its `copies` and `verdict`.
    """
    screened = screen_rows(df, spec.keys, within=["run_id"])
    screened = materialize(screened, new_work_folder(df.sparkSession, "screened"))
    quarantine.rewrite(lambda _: screened.filter(F.col("verdict") != LOAD))
    store_batches(screened.filter(F.col("verdict") == LOAD), batches)
    return screened


def apply_pending_runs(
    runs: DataFrame,
    batches: Table,
    history: Table,
    spec: HistorySpec,
    stop_after: int | None = None,
) -> int:
    """Apply the runs after the last committed run in `run_id` order, and return how many were processed.

    `runs` is a schedule with one row per load: `run_id`, `run_date` and `refresh_type`. Each outcome,
    including a rejection, is committed together with its data, so calling this again after a crash or
    after reaching `stop_after` resumes with the next run. A run that arrives after a later run has been
    applied is logged once as rejected.
    """
    snapshot = history.latest()
    schedule = runs.select("run_id", "run_date", "refresh_type").collect()
    if past_runs := {
        run.run_id: run
        for run in schedule
        if snapshot.has(WriteOffset(_RUN_SEQUENCE_KEY, run.run_id))
    }:
        logged_runs = (
            read_run_log(history)
            .filter(F.col("run_id").isin(list(past_runs)))
            .select("run_id")
            .collect()
        )
        for run_id in sorted(
            past_runs.keys() - {entry.run_id for entry in logged_runs}
        ):
            _reject_late_run(past_runs[run_id], history)
    pending = sorted(
        run
        for run in schedule
        if not snapshot.has(WriteOffset(_RUN_SEQUENCE_KEY, run.run_id))
    )[:stop_after]
    for run in pending:
        _apply_run(run, read_batch(batches, run.run_id), history, spec)
    return len(pending)


def _apply_run(run: Row, source: DataFrame, history: Table, spec: HistorySpec) -> None:
    offset = WriteOffset(_RUN_SEQUENCE_KEY, run.run_id)

    def stage_and_commit() -> None:
        staged = stage_load(
            source, history, spec, run.run_date, Mode.as_typed(run.refresh_type)
        )
        if not staged.base.has(offset):
            staged.publish(offset)

    retry_on_conflict(stage_and_commit)


def _reject_late_run(run: Row, history: Table) -> None:
    offset = WriteOffset(f"late run {run.run_id}", run.run_id)

    def commit_rejection() -> None:
        snapshot = history.latest()
        issue = ValidationIssue(
            "late_run",
            f"run {run.run_id} was announced after run {snapshot.marks[_RUN_SEQUENCE_KEY]} was applied",
        )
        if not snapshot.has(offset):
            StagedLoad(
                history,
                snapshot,
                build_rejected_report(
                    [issue], run.run_date, Mode.as_typed(run.refresh_type)
                ),
            ).publish(offset)

    retry_on_conflict(commit_rejection)


def read_run_log(history: Table) -> DataFrame:
    """Read all load reports for a history table, each with its `release` and, for queued loads, its `run_id`."""
    return history.reports(f"run_id bigint, {REPORT_SCHEMA}")
