"""Exactly-once streaming writes to published tables, with tiered compaction."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dimledger.functions.columns import columns
from dimledger.sources.folders import Folder
from dimledger.sources.tables import (
    ConflictError,
    WriteOffset,
    Table,
    label_of,
    tier_of,
)

FOLDERS_PER_TIER = 16


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, WriteOffset], None],
    tables_to_compact: Sequence[Table] = (),
) -> DataStreamWriter:
    """Call `handler` with each micro-batch and its write offset, then run `compact_tiers` on `tables_to_compact`.

    Spark replays the last batch after an interruption. Writes that pass the offset as `mark` are idempotent,
    so a handler may write to several tables and be interrupted between any two. Offsets include the
    query ID because a new checkpoint at the same location restarts batch IDs from 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder.at(batch_df.sparkSession, checkpoint).read_text("metadata")
        )["id"]
        handler(batch_df, WriteOffset(query_id, batch_id))
        for table in tables_to_compact:
            compact_tiers(table)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def compact_tiers(table: Table, sort_cols: Sequence[str] = ()) -> None:
    """Compact each full tier of a label's folders into one folder of the next tier, sorted by `sort_cols` if given.

    Folder count and write amplification both grow logarithmically with the number of batches. Compaction
    changes no rows, so after an interruption or a write conflict it is simply left to the next batch.
    """
    snapshot = table.latest()
    folder_groups = defaultdict(list)
    for folder in snapshot.folders:
        folder_groups[tier_of(folder), label_of(folder)].append(folder)
    full_groups = [
        group_key
        for group_key, folders in folder_groups.items()
        if len(folders) >= FOLDERS_PER_TIER
    ]
    if not full_groups:
        return
    tier, label = min(full_groups)
    df = table.read(replace(snapshot, folders=folder_groups[tier, label], origin=None))
    compacted = table.write(
        df.orderBy(*columns(sort_cols)) if sort_cols else df,
        snapshot,
        F.lit(label),
        tier=tier + 1,
    )
    with suppress(ConflictError):
        table.publish_written(
            replace(
                snapshot.replacing(folder_groups[tier, label], compacted),
                origin=snapshot.origin,
            ),
            compacted,
        )
        compact_tiers(table, sort_cols)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
