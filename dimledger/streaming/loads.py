"""Streaming wrappers that run the batch jobs on incoming stage files and load runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dimledger.plans.backlog import apply_pending_runs
from dimledger.plans.staging import ingest_lines
from dimledger.sources.stage import Stage
from dimledger.sources.tables import WriteOffset, Table
from dimledger.spec import HistorySpec
from dimledger.streaming.sink import for_each_batch


def ingest_arriving_files(
    stage: Stage, schema: StructType, staging: Table, quarantine: Table, checkpoint: str
) -> DataStreamWriter:
    """Ingest each new stage file exactly once. `staging` has `file_name` followed by the `schema` columns."""

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        lines_df = stage.without_repeats(batch_df)
        ingest_lines(
            lines_df,
            stage.csv,
            schema,
            staging,
            quarantine,
            with_file_name=True,
            mark=mark,
        )

    return for_each_batch(
        stage.arriving_lines(), checkpoint, process_batch, [staging, quarantine]
    )


def apply_arriving_runs(
    runs_df: DataFrame,
    batches: Table,
    history: Table,
    spec: HistorySpec,
    checkpoint: str,
) -> DataStreamWriter:
    """Apply incoming load runs in `run_id` order. A run's data must already be in `batches` when it arrives.

    Rejected runs are recorded in the run log and do not stop the stream.
    """
    return for_each_batch(
        runs_df,
        checkpoint,
        lambda new_runs_df, _: apply_pending_runs(new_runs_df, batches, history, spec),
    )
