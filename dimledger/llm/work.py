"""Shared utilities for multi-step jobs: intermediate tables, size-checked broadcasts and prefix sums."""

import io
import math
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Self
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimledger.sources.folders import materialize, new_work_folder

MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


class Workspace:
    """Intermediate tables under `spark.checkpoint.dir`. They cut lineage and outlive any executor.

    Used in a `with` block, the workspace removes its tables when the block ends.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = new_work_folder(spark, purpose)
        if cleanup_stack := _cleanups.get():
            cleanup_stack.push(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise `df` by writing it and reading it back. Its shuffle files are cleaned up immediately."""
        with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
            return materialize(df, self._folder.new_child("table-"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` and leave its files in the shared folder so a returned DataFrame can read them."""
    return Workspace(df.sparkSession, purpose).save(df)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete all workspaces created in the block on exit. Save results to a workspace created beforehand."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def is_broadcastable(materialized_df: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether a materialised table fits the broadcast size limit, given `row_bytes` per row."""
    return (
        materialized_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int = 16
) -> DataFrame:
    """Add a broadcast hint if the table is small. Otherwise its joins shuffle and rely on Spark's skew handling."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df, row_bytes)
        else materialized_df
    )


def task_count(spark: SparkSession, work: float, work_per_task: int) -> int:
    """Return the task count needed to stay within `work_per_task`, with at least one per shuffle partition."""
    return max(
        math.ceil(work / work_per_task),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_prefix_sum(
    materialized_df: DataFrame,
    order: Sequence[Column | str],
    amount: Column,
    output_col: str,
    work: Workspace,
) -> DataFrame:
    """Add `output_col` with the exclusive prefix sum of `amount`, ordered by `order`.

    Rows are range-partitioned, so a skewed leading sort key is spread across many tasks. Only the
    per-partition subtotals are processed in a single task.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranged = materialized_df.repartitionByRange(*order).withColumns(
        {"_range": F.spark_partition_id(), "_amount": amount}
    )
    local_sum = F.sum("_amount").over(preceding.partitionBy("_range").orderBy(*order))
    summed = work.save(ranged.withColumn(output_col, F.coalesce(local_sum, F.lit(0))))
    subtotals = summed.groupBy("_range").agg(F.sum("_amount").alias("_amount"))
    partition_offset = F.coalesce(
        F.sum("_amount").over(preceding.orderBy("_range")), F.lit(0)
    )
    joined = summed.join(
        F.broadcast(subtotals.select("_range", partition_offset.alias("_carried"))),
        "_range",
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_carried")).drop(
        "_range", "_amount", "_carried"
    )


def ship_package_to_executors(spark: SparkSession) -> None:
    """Distribute the package source once per SparkContext, so executors do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in package_dir.rglob("*.py"):
            archive.write(path, path.relative_to(package_dir.parent))
    folder = new_work_folder(spark, package_dir.name)
    archive_name = f"{folder.name}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).uri)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
