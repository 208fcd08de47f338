"""Load support for plain Parquet or ORC catalog tables, as created by `CREATE TABLE ... USING`."""

import hashlib
import json
import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from dimledger.functions.schemas import align_for_write
from dimledger.sources.catalog import (
    UnknownTableError,
    read_table,
    quote_qualified_name,
    sql_text,
    table_exists,
)
from dimledger.sources.folders import Folder
from dimledger.sources.tables import (
    Buckets,
    ConflictError,
    Release,
    Table,
    Written,
    run_post_commit_step,
    find_published_table,
)

FORMATS = ("orc", "parquet")

# Key in `Release.marks` that holds the fingerprint of the files the release was read from.
_FILES = "files"
_CUSTOM_LOCATION_MESSAGE = (
    "{!r} has partitions with a location of their own; copy it and load into the copy"
)


class LayoutError(ValueError):
    """Raised when a table exists but its layout does not support an atomic overwrite."""


class PlainTable:
    """The subset of the `Table` interface used by loads. Preserves name, format, partitioning and bucketing.

    A load writes the full history to a sibling of the table directory. An unpartitioned table then has
    its location updated. The catalog cannot relocate multiple partitions atomically, so for a partitioned
    table the two directories are swapped. Old files are never deleted. Use a single writer at a time:
    concurrent writes are detected up until publishing, but the catalog has no compare-and-swap.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        if not table_exists(spark, name):
            raise UnknownTableError(f"there is no table {name!r}")
        details = self._details()
        if details.get("provider", "").lower() not in FORMATS:
            raise LayoutError(
                f"{name!r} is no Parquet or ORC table; copy it and load into the copy"
            )
        self.name = ".".join([*details["namespace"], details["table_name"]])
        self._prefix = f"{details['table_name']}-"
        self._depth = len(details.get("partition_columns", ()))
        self._buckets = (
            Buckets(details["bucket_columns"], details["num_buckets"])
            if "num_buckets" in details
            else None
        )
        if self._depth:
            self._finish_trade()
            partition_pattern = "".join(
                f"/{re.escape(column)}=[^/]*" for column in details["partition_columns"]
            )
            table_path = self._folder().uri.partition(":")[2]
            default_path_pattern = re.compile(
                f"{re.escape(table_path)}{partition_pattern}/[^/]*$"
            )
            if not all(
                default_path_pattern.search(unquote(file)) for file in self._files()
            ):
                raise LayoutError(_CUSTOM_LOCATION_MESSAGE.format(name))

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {quote_qualified_name(self.name)} AS JSON"
            ).first()[0]
        )

    def _folder(self, suffix: str = "") -> Folder:
        return Folder.at(self.spark, self._details()["location"].rstrip("/") + suffix)

    def _files(self) -> list[str]:
        self.spark.catalog.refreshTable(quote_qualified_name(self.name))
        return sorted(read_table(self.spark, self.name).inputFiles())

    def _state(self) -> int:
        return int.from_bytes(
            hashlib.sha256(
                "\n".join([self._folder().uri, *self._files()]).encode()
            ).digest()
        )

    def latest(self) -> Release:
        """Refresh the table and return a release with a fingerprint of its current file listing."""
        marks = {_FILES: self._state()}
        return Release(0, read_table(self.spark, self.name).schema.json(), marks=marks)

    def read_for_merge(self, release: Release) -> DataFrame:
        """Read the full table."""
        return read_table(self.spark, self.name)

    def write(
        self,
        df: DataFrame,
        base: Release,
        part: Column | None = None,
        in_buckets: bool = False,
    ) -> Written:
        """Write rows to a sibling directory through a temporary table with the same layout and options."""
        folder = self._folder("/..").new_child(self._prefix)
        temp_table = quote_qualified_name(
            f"{self.name}_{folder.name.removeprefix(self._prefix)}"
        )
        df = align_for_write(df, base.declared_schema)
        self.spark.sql(
            f"CREATE TABLE {temp_table} LIKE {quote_qualified_name(self.name)} LOCATION {sql_text(folder.make().uri)}"
        )
        try:
            (self._buckets.distribute(df) if self._buckets else df).write.insertInto(
                temp_table
            )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
        return Written(folder, [])

    def publish_written(self, release: Release, written: Written) -> str | None:
        """Commit the written rows, unless the table's files have changed since `latest`. Return any warning."""
        if self._state() != release.marks[_FILES]:
            written.root.remove()
            raise ConflictError(f"{self.name} was changed by another writer")
        if self._depth:
            self._trade_places(written.root)
            return run_post_commit_step(
                self._tidy_up,
                f"{self.name} may still list partitions that are now empty",
            )
        try:
            self.spark.sql(
                f"ALTER TABLE {quote_qualified_name(self.name)} SET LOCATION {sql_text(written.root.uri)}"
            )
        except Exception as error:
            if self._folder().uri != written.root.uri:
                raise
            return (
                f"the catalog reported an error after it had moved {self.name}: {error}"
            )
        return None

    def _trade_places(self, staged_dir: Folder) -> None:
        """Register the new partitions while they are empty, then swap the directories. Roll back on failure."""
        table_dir = self._folder()
        backup_dir = self._folder("-outgoing")
        for partition in _iter_partition_paths(staged_dir, self._depth):
            (table_dir / partition).make()
        table_dir.make()
        self.spark.sql(
            f"MSCK REPAIR TABLE {quote_qualified_name(self.name)} ADD PARTITIONS"
        )
        n_files = len(
            self.spark.read.format("binaryFile")
            .load(staged_dir.uri, recursiveFileLookup=True)
            .inputFiles()
        )
        try:
            table_dir.move_to(backup_dir)
            staged_dir.move_to(table_dir)
            if len(self._files()) != n_files:
                raise LayoutError(_CUSTOM_LOCATION_MESSAGE.format(self.name))
        except Exception:
            if not staged_dir.exists():
                table_dir.move_to(staged_dir)
            self._finish_trade()
            raise

    def _finish_trade(self) -> None:
        """Finalize a swap: archive the old directory if the new one is in place, otherwise restore it."""
        table_dir = self._folder()
        backup_dir = self._folder("-outgoing")
        if backup_dir.exists():
            backup_dir.move_to(
                self._folder("/..").new_child(self._prefix)
                if table_dir.exists()
                else table_dir
            )
            self.spark.catalog.refreshTable(quote_qualified_name(self.name))

    def _tidy_up(self) -> None:
        self._finish_trade()
        self.spark.sql(
            f"MSCK REPAIR TABLE {quote_qualified_name(self.name)} DROP PARTITIONS"
        )


def open_target(spark: SparkSession, name: str) -> Table | PlainTable:
    """Open the named table as a load target."""
    return (
        Table.open(spark, name)
        if find_published_table(spark, name)
        else PlainTable(spark, name)
    )


def _iter_partition_paths(folder: Folder, depth: int) -> Iterator[str]:
    for name in folder.names("*=*"):
        yield from (
            (
                f"{name}/{subpath}"
                for subpath in _iter_partition_paths(folder / name, depth - 1)
            )
            if depth > 1
            else [name]
        )
