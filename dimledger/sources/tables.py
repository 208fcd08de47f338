"""Versioned Parquet tables with atomic commits.

Spark cannot MERGE into Parquet, and overwriting a directory that the same plan reads destroys its data.
Rows are therefore always written to new directories, and a numbered release (snapshot) lists the
partitions that make up the table. Readers query the table name, a catalog view over the latest release.

    <database folder>/<table>/data/_write=<id>/_part=<label>/*.parquet
    <database folder>/<table>/releases/<number>/release.json
"""

import json
import logging
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dimledger.functions.columns import columns, quoted
from dimledger.functions.schemas import (
    align_for_write,
    replace_char_varchar_with_string,
)
from dimledger.sources.catalog import (
    UnknownTableError,
    read_table,
    quote_qualified_name,
    sql_text,
    table_exists,
)
from dimledger.sources.folders import Folder, OwnFolder

log = logging.getLogger(__name__)

WRITE_COLUMN = "_write"
PART_COLUMN = "_part"
# Partition label used when a write does not specify one.
DEFAULT_LABEL = "all"

MAX_PUBLISH_ATTEMPTS = 5

_RELEASE_FILE = "release.json"
_SESSION_CATALOG = "spark_catalog."
_FOLDER_SQL = (
    f"concat('{WRITE_COLUMN}=', {WRITE_COLUMN}, '/{PART_COLUMN}=', {PART_COLUMN})"
)

Result = TypeVar("Result")


class ConflictError(RuntimeError):
    """Raised when a concurrent writer published first, so the write was based on a stale release."""


class WriteOffset(NamedTuple):
    """A position in a sequence of writes, such as a run ID or a streaming batch ID."""

    sequence: str
    position: int


class Buckets(NamedTuple):
    """Bucketing of a history table by business key, which lets loads avoid shuffling the stored versions."""

    keys: Sequence[str]
    number: int

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each bucket is handled by one task."""
        return df.repartition(self.number, *columns(self.keys))


class ValidatedPartitions(NamedTuple):
    """Partitions that passed validation. Loads with the same `layout` on or after `run_date` need not recheck them."""

    layout: str
    run_date: str
    folders: Sequence[str]


@dataclass(frozen=True)
class Release:
    """A snapshot of a table.

    `origin` is the source table that a shallow clone still reads from. `marks` holds the last committed
    offset of each write sequence, and `report` is the report of the job that produced this release. Both
    are committed atomically with the data, which gives exactly-once semantics across restarts.
    """

    number: int
    schema_json: str
    buckets: Buckets | None = None
    folders: Sequence[str] = ()
    origin: str | None = None
    marks: Mapping[str, int] = field(default_factory=dict)
    report: Mapping[str, Any] | None = None
    checked: ValidatedPartitions | None = None

    @property
    def declared_schema(self) -> StructType:
        """The declared schema, including CHAR and VARCHAR lengths."""
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with CHAR and VARCHAR replaced by STRING."""
        return replace_char_varchar_with_string(self.declared_schema)

    @property
    def is_in_buckets(self) -> bool:
        """Whether all data is bucketed. A clone's data is bucketed only after it has been rewritten."""
        return self.buckets is not None and self.origin is None

    def has(self, mark: WriteOffset | None) -> bool:
        """Return whether the write at this offset has already been committed."""
        return (
            mark is not None
            and mark.sequence in self.marks
            and self.marks[mark.sequence] >= mark.position
        )

    def next(
        self,
        mark: WriteOffset | None = None,
        report: Mapping[str, Any] | None = None,
        **changes: Any,
    ) -> Self:
        """Build the next release with the given changes applied."""
        marks = {**self.marks, **({mark.sequence: mark.position} if mark else {})}
        return replace(
            self, number=self.number + 1, marks=marks, report=report, **changes
        )

    def replacing(
        self,
        folders: Collection[str],
        written: "Written",
        mark: WriteOffset | None = None,
        **changes: Any,
    ) -> Self:
        """Build the next release, replacing `folders` and any origin with the written partitions."""
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in self.folders if folder not in replaced_folders
        ]
        return self.next(
            mark, folders=[*retained_folders, *written.folders], origin=None, **changes
        )


class Written(NamedTuple):
    """An uncommitted write: its root directory and its partition paths, in the format of `Release.folders`."""

    root: OwnFolder
    folders: Sequence[str]


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run an operation, retrying on ConflictError. Each attempt must start from the latest release."""
    for _ in range(MAX_PUBLISH_ATTEMPTS - 1):
        with suppress(ConflictError):
            return operation()
    return operation()


def run_post_commit_step(step: Callable[[], None], failure_message: str) -> str | None:
    """Run a post-commit step with retries. If all attempts fail, return a warning, as the commit is still valid."""
    for _ in range(MAX_PUBLISH_ATTEMPTS):
        try:
            step()
        except Exception as error:
            warning = f"{failure_message}: {error}"
        else:
            return None
    log.warning(warning)
    return warning


def label_of(folder: str) -> str:
    """Extract the partition label from a release's partition path."""
    return folder.rpartition("=")[2]


def tier_of(folder: str) -> int:
    """Extract the compaction tier from a release's partition path."""
    match = re.match(f"{WRITE_COLUMN}=tier([0-9]+)_", folder)
    return int(match[1]) if match else 0


class Table:
    """A published table. All state is stored in its directory, so any number of jobs can open it."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        database, _, table = name.lower().rpartition(".")
        database = (
            database.removeprefix(_SESSION_CATALOG) or spark.catalog.currentDatabase()
        )
        if not (
            table.isascii()
            and table.isidentifier()
            and spark.catalog.databaseExists(quoted(database))
        ):
            raise UnknownTableError(f"{name!r} is no table name in a known database")
        self.spark = spark
        self.name = f"{database}.{table}"
        root = (
            Folder.at(spark, spark.catalog.getDatabase(quoted(database)).locationUri)
            / table
        )
        self._data = root / "data"
        self._releases = root / "releases"
        # Partitions this instance last registered in each catalog table, cached to avoid adding them twice.
        self._registered: dict[str, set[str]] = {}

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Self:
        """Open an existing table and refresh its view, in case a writer stopped right after committing."""
        table = cls(spark, name)
        table._expose(table.latest())
        return table

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        buckets: Buckets | None = None,
    ) -> Self:
        """Create an empty table, or open it if it exists."""
        return cls(spark, name)._begin(Release(1, schema.json(), buckets))

    @classmethod
    def create_or_replace(
        cls, spark: SparkSession, name: str, schema: StructType
    ) -> Self:
        """Create an empty table with this schema, replacing any existing contents. Old releases remain readable."""
        table = cls.create(spark, name, schema)
        base = table.latest()
        if (
            base.folders
            or base.origin
            or base.buckets
            or base.schema_json != schema.json()
        ):
            table.publish(Release(base.number + 1, schema.json()))
        return table

    @classmethod
    def copy(
        cls, spark: SparkSession, name: str, source: str, buckets: Buckets | None = None
    ) -> Self:
        """Create a table from the current rows of any table or view, or open it if it exists."""
        published_table = find_published_table(spark, source)
        schema = (
            published_table.latest().declared_schema
            if published_table
            else read_table(spark, source).schema
        )
        table = cls.create(spark, name, schema, buckets)
        if table.latest().number == 1:
            table.rewrite(
                lambda _: read_latest(spark, source), mark=WriteOffset("copy", 0)
            )
        return table

    @classmethod
    def clone(
        cls, spark: SparkSession, name: str, source: str, buckets: Buckets | None = None
    ) -> Self:
        """Like `copy`, but shallow-clone an immutable source: no data is copied until a job rewrites it.

        The source is never modified, but until that rewrite any changes to it are visible in the clone.
        Published tables are expected to change, so they are copied immediately.
        """
        if find_published_table(spark, source):
            return cls.copy(spark, name, source, buckets)
        return cls(spark, name)._begin(
            Release(1, read_table(spark, source).schema.json(), buckets, origin=source)
        )

    def _begin(self, initial_release: Release) -> Self:
        if self.exists():
            self._expose(self.latest())
        elif table_exists(self.spark, self.name):
            raise ValueError(
                f"{self.name} exists and is no published table; clone it under another name"
            )
        else:
            self.publish(initial_release)
        return self

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._is_published(1)

    def _is_published(self, number: int) -> bool:
        return (self._releases / f"{number:010d}" / _RELEASE_FILE).exists()

    def latest(self) -> Release:
        """Return the latest published release."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            raise UnknownTableError(
                f"there is no published table {self.name!r}: create it, or clone an existing one"
            )
        next_number = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._is_published(n),
        )
        return self.release(next_number - 1)

    def release(self, number: int) -> Release:
        """Load a release by number."""
        release = Release(
            **json.loads((self._releases / f"{number:010d}").read_text(_RELEASE_FILE))
        )
        buckets = release.buckets
        validated = release.checked
        return replace(
            release,
            buckets=buckets and Buckets(*buckets),
            checked=validated and ValidatedPartitions(*validated),
        )

    def reports(self, schema: str) -> DataFrame:
        """Return the `release` number and the report fields in `schema` for each release that has a report."""
        releases_df = self.spark.read.json(
            self._releases.uri,
            f"number bigint, report struct<{schema}>",
            recursiveFileLookup=True,
        )
        return releases_df.filter("report is not null").select(
            F.col("number").alias("release"), "report.*"
        )

    def read(self, release: Release | None = None) -> DataFrame:
        """Read a release, by default the latest. Later releases do not affect the result."""
        return self.read_parts(release).drop(PART_COLUMN)

    def read_parts(self, release: Release | None = None) -> DataFrame:
        """Like `read`, but include each row's partition label as PART_COLUMN. Filters on it prune partitions."""
        return self._scan(release or self.latest()).drop(WRITE_COLUMN)

    def read_labels(self, labels: Collection[str]) -> DataFrame:
        """Read the partitions with the given labels, without scanning any others."""
        release = self.latest()
        matching_folders = [
            folder for folder in release.folders if label_of(folder) in labels
        ]
        return self.read(replace(release, folders=matching_folders, origin=None))

    def _scan(self, release: Release) -> DataFrame:
        schema = release.schema.add(WRITE_COLUMN, StringType()).add(
            PART_COLUMN, StringType()
        )
        if release.folders:
            paths = [(self._data / folder).uri for folder in release.folders]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self._data.uri)
                .parquet(*paths)
            )
        else:
            null_columns = [
                F.lit(None).cast(schema_field.dataType).alias(schema_field.name)
                for schema_field in schema
            ]
            df = self.spark.range(1).select(*null_columns).limit(0)
        if release.origin is None:
            return df
        return df.unionByName(
            read_table(self.spark, release.origin), allowMissingColumns=True
        )

    def folders_with(
        self, release: Release, row_filter: Column | Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """List the release's partitions that contain a row matching a predicate or filter function."""
        if not release.folders:
            return []
        df = self._scan(replace(release, origin=None))
        matched_df = (
            df.filter(row_filter) if isinstance(row_filter, Column) else row_filter(df)
        )
        return [
            folder
            for (folder,) in matched_df.select(WRITE_COLUMN, PART_COLUMN)
            .distinct()
            .selectExpr(_FOLDER_SQL)
            .collect()
        ]

    def read_for_merge(self, release: Release) -> DataFrame:
        """Like `read`, but preserve the release's bucketing metadata for the query planner."""
        if release.is_in_buckets:
            # Bucketing metadata is only in the catalog, and a union preserves it only if the table qualifier is dropped.
            return self.spark.sql(self._register(release)).toDF(*release.schema.names)
        return self.read(release)

    def write(
        self,
        df: DataFrame,
        base: Release,
        part: Column | None = None,
        in_buckets: bool = False,
        extra: Sequence[str] = (),
        tier: int = 0,
    ) -> Written:
        """Write rows in the layout of `base` without publishing them, with one partition per `part` label.

        Labels consist of letters, digits and dashes. Set `in_buckets` to skip repartitioning by bucket.
        The `extra` columns are written to the files but are not visible to readers of the table. `tier` is
        the number of times the rows have been compacted from smaller partitions.
        """
        df = df.withColumn(
            PART_COLUMN, F.lit(DEFAULT_LABEL) if part is None else part.cast("string")
        )
        df = align_for_write(
            df,
            StructType(
                [
                    *base.declared_schema,
                    *(df.schema[name] for name in (*extra, PART_COLUMN)),
                ]
            ),
        )
        root = self._data.new_child(
            f"{WRITE_COLUMN}=tier{tier}_" if tier else f"{WRITE_COLUMN}="
        )
        if base.buckets:
            self._write_buckets(
                df if in_buckets else base.buckets.distribute(df), base.buckets, root
            )
        else:
            df.write.partitionBy(PART_COLUMN).parquet(root.uri)
        return Written(
            root, [f"{root.name}/{name}" for name in root.names(f"{PART_COLUMN}=*")]
        )

    def _write_buckets(
        self, df: DataFrame, buckets: Buckets, folder: OwnFolder
    ) -> None:
        """Write through an external table, as bucketed writes need the catalog. Dropping the table keeps its files."""
        temp_table = quote_qualified_name(
            f"{self.name}_{folder.name.replace('=', '_')}"
        )
        writer = df.write.partitionBy(PART_COLUMN).bucketBy(
            buckets.number, *buckets.keys
        )
        writer.saveAsTable(temp_table, format="parquet", path=folder.uri)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def publish(self, release: Release) -> str | None:
        """Commit a release and update the view, or raise ConflictError if the release number already exists.

        An exception always means that the table is unchanged. If only the view update fails, the release stays
        committed and a warning is returned; the next job to open or modify the table repairs the view.
        """
        release_query = self._register(release)
        self._commit(release)
        return run_post_commit_step(
            lambda: self._expose(release, release_query),
            f"the view {self.name} shows an earlier release",
        )

    def _commit(self, release: Release) -> None:
        """Commit a release with a single directory rename, which is atomic on HDFS and POSIX file systems.

        If a concurrent writer commits first, the pending directory ends up nested in that writer's release
        directory, where Spark ignores it because of its underscore prefix.
        """
        pending_dir = self._releases.new_child("_pending-")
        release_dir = self._releases / f"{release.number:010d}"
        if not release_dir.exists():
            pending_dir.write_text(
                _RELEASE_FILE, json.dumps(asdict(release), default=str)
            )
            try:
                pending_dir.move_to(release_dir)
            except Exception:
                # A remote rename can succeed even if its response is lost.
                if pending_dir.exists():
                    raise
            if not (release_dir / pending_dir.name).exists():
                return
        raise ConflictError(
            f"release {release.number} of {self.name} was published by another writer"
        )

    def append(
        self, df: DataFrame, part: Column | None = None, mark: WriteOffset | None = None
    ) -> None:
        """Append rows, unless `mark` is already committed. Concurrent appends never conflict logically."""
        base = self.latest()
        if not base.has(mark):
            self.adopt(self.write(df, base, part), base, mark)

    def adopt(
        self,
        written: Written,
        base: Release,
        mark: WriteOffset | None = None,
        replace_all: bool = False,
    ) -> None:
        """Publish an append or overwrite that is independent of existing data, retrying on the latest release on conflict."""
        while not base.has(mark):
            append_release = base.next(mark, folders=[*base.folders, *written.folders])
            try:
                self.publish(
                    base.replacing(base.folders, written, mark)
                    if replace_all
                    else append_release
                )
                return
            except ConflictError:
                base = self.latest()
        written.root.remove()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
        mark: WriteOffset | None = None,
        only: Callable[[str], bool] | None = None,
    ) -> Release:
        """Overwrite the data with `transform(df)`, unless `mark` is already committed. Retry on conflict.

        Partitions that do not match the `only` predicate are neither read nor replaced.
        """

        def attempt_rewrite() -> Release:
            base = self.latest()
            if base.has(mark):
                return base
            affected_folders = list(filter(only, base.folders))
            written = self.write(
                transform(self.read(replace(base, folders=affected_folders))),
                base,
                part,
            )
            release = base.replacing(affected_folders, written, mark)
            self.publish_written(release, written)
            return release

        return retry_on_conflict(attempt_rewrite)

    def publish_written(self, release: Release, written: Written) -> str | None:
        """Like `publish`, but delete the newly written files on conflict."""
        try:
            return self.publish(release)
        except ConflictError:
            written.root.remove()
            raise

    def unpublished_folders(self) -> list[str]:
        """List directories that no release references, from both aborted jobs and writes still in progress."""
        write_dirs = set(self._data.names(f"{WRITE_COLUMN}=*"))
        releases = map(self.release, range(1, self.latest().number + 1))
        write_dirs -= {
            folder.partition("/")[0]
            for release in releases
            for folder in release.folders
        }
        return sorted((self._data / name).uri for name in write_dirs)

    def retired_folders(self, keep_releases: int = 1) -> list[str]:
        """List directories referenced only by releases older than the latest `keep_releases`.

        Nothing is deleted, because only the table owner knows when readers have finished with them.
        """
        releases = [
            self.release(number) for number in range(self.latest().number, 0, -1)
        ]
        retained = {
            folder
            for release in releases[: max(keep_releases, 1)]
            for folder in release.folders
        }
        expired = {
            folder for release in releases for folder in release.folders
        } - retained
        return sorted((self._data / folder).uri for folder in expired)

    def _register(self, release: Release) -> str:
        """Register a release's partitions in the backing catalog table and return the query that reads them."""
        schema = release.declared_schema.toNullable()
        bucket_clause = ""
        if buckets := release.buckets:
            bucket_clause = f"CLUSTERED BY ({_column_list(buckets.keys)}) INTO {buckets.number} BUCKETS"
        ddl = f"({schema.toDDL()}) USING parquet PARTITIONED BY ({WRITE_COLUMN} string, {PART_COLUMN} string) {bucket_clause}"
        backing_table = quote_qualified_name(
            f"{self.name}__files_{zlib.crc32(ddl.encode()):08x}"
        )
        if not self.spark.catalog.tableExists(backing_table):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {backing_table} {ddl} LOCATION {sql_text(self._data.make().uri)}"
            )
            self._registered.pop(backing_table, None)
        if new_folders := sorted(
            set(release.folders) - self._registered.get(backing_table, set())
        ):
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(map(_partition_sql, new_folders))}"
            )
        self._registered[backing_table] = set(release.folders)
        folder_literals = ", ".join(map(sql_text, release.folders)) or "NULL"
        return f"SELECT {_column_list(schema.names)} FROM {backing_table} WHERE {_FOLDER_SQL} IN ({folder_literals})"

    def _expose(self, release: Release, release_query: str | None = None) -> None:
        """Point the view at a release, or at a newer one if it has been published in the meantime."""
        query = release_query or self._register(release)
        if release.origin:
            query += f" UNION ALL SELECT {_column_list(release.schema.names)} FROM {quote_qualified_name(release.origin)}"
        command = (
            "ALTER VIEW"
            if table_exists(self.spark, self.name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{command} {quote_qualified_name(self.name)} AS {query}")
        if self._is_published(release.number + 1):
            self._expose(self.latest())


def read_latest(spark: SparkSession, name: str) -> DataFrame:
    """Read any table by name. Published tables are read from the latest release, even if the view is missing or stale."""
    published_table = find_published_table(spark, name)
    return published_table.read() if published_table else read_table(spark, name)


def find_published_table(spark: SparkSession, name: str) -> Table | None:
    """Return the published table with this name, or None if it does not exist."""
    try:
        table = Table(spark, name)
    except UnknownTableError:
        return None
    return table if table.exists() else None


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def _partition_sql(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {sql_text(value)}' for name, value in partition_spec)})"
