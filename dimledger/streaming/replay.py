"""Replay stored rows through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dimledger.functions.schemas import align
from dimledger.sources.folders import Folder
from dimledger.streaming.sink import run_available_now

# Sorted input produces few files per delivery. Small row groups let many tasks read them in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def replay_as_stream(
    df: DataFrame,
    schema: StructType,
    order_col: Column,
    folder: Folder,
    job: Callable[[DataFrame], DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Replay `df` through `job` in deliveries of roughly equal size, ascending by the numeric `order_col`.

    The job stops after each delivery and resumes from its checkpoint for the next. Calling this
    again with the same folder continues the same stream.
    """
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    (upper_bounds,) = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()
    delivery_col = sum(
        (
            F.when(order_col > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )
    pending_dir = folder.new_child("waiting-")
    input_dir = (folder / "inbox").make()
    deliveries_df = align(df, schema).withColumn("delivery", delivery_col)
    deliveries_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "delivery"
    ).parquet(pending_dir.uri)

    stream_df = df.sparkSession.readStream.schema(schema).parquet(
        input_dir.uri, recursiveFileLookup=True
    )
    for delivery_id in range(deliveries):
        if (partition_dir := pending_dir / f"delivery={delivery_id}").exists():
            partition_dir.move_to(input_dir / f"{pending_dir.name}-{delivery_id}")
        run_available_now(job(stream_df))
