"""Keys, schemas and run dates for the retail tables."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from dimledger.operators.feed import FeedSpec
from dimledger.plans.load import RunReport, load_table
from dimledger.sources.catalog import (
    register_parquet_table,
    create_database,
    read_table,
)
from dimledger.sources.folders import new_work_folder
from dimledger.sources.stage import CsvFormat, Stage
from dimledger.sources.tables import Table
from dimledger.spec import HistorySpec, Mode
from dimledger.streaming.facts import FactSpec

RUN_DATE = date(2022, 10, 26)
NEXT_RUN_DATE = date(2022, 10, 27)

# Sentinel end date that the legacy loader wrote for open versions.
LEGACY_OPEN_END = date(2999, 12, 31)

STORES = HistorySpec(["store_id"])
PRICES = HistorySpec(
    ["store_id", "product_id", "channel", "currency", "min_qty"],
    "valid_from",
    "valid_to",
    flag=None,
    open_end=None,
)
FEED = FeedSpec(
    ["store_id"], ["location", "value"], "feed_id", "changed_at", "received_at"
)
RECEIPTS = FactSpec("receipt_id", ["store_id"], "sold_at", "amount")

# Store files are comma-delimited with one header line. NULL and empty fields are read as null.
STORE_FILES = CsvFormat(
    delimiter=",", header_lines=1, null_markers=("", "NULL"), line_break="\n"
)

# Schema of the store staging table. Column order matches the CSV field order.
STAGING_SCHEMA = (
    StructType()
    .add("store_id", VarcharType(5))
    .add("location", VarcharType(100))
    .add("value", LongType())
)
FEED_SCHEMA = (
    StructType()
    .add("feed_id", LongType())
    .add("store_id", StringType())
    .add("location", StringType())
    .add("value", LongType())
    .add("changed_at", TimestampNTZType())
    .add("received_at", TimestampNTZType())
)
RECEIPT_SCHEMA = (
    StructType()
    .add("receipt_id", LongType())
    .add("store_id", StringType())
    .add("sold_at", TimestampNTZType())
    .add("amount", DecimalType(12, 2))
)
UPLOAD_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        *RECEIPT_SCHEMA,
        StructField("uploaded_at", TimestampNTZType()),
    ]
)
RUN_SCHEMA = (
    StructType()
    .add("run_id", LongType())
    .add("run_date", DateType())
    .add("refresh_type", StringType())
)

# Tables that a recorded load procedure call may reference.
CALLABLE_TABLES = (
    "store_delta",
    "store_snapshot",
    "store_feed",
    "price_snapshot",
    "store_history",
    "legacy_history",
    "price_history",
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


class Workspace:
    """An isolated database on the cluster's shared storage, created for each run of a job that writes data."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = new_work_folder(spark, "retail")
        self._data_dir = data_dir
        self._report_numbers = count(1)
        self._database = self.folder.name.replace("-", "_")
        create_database(spark, self._database, (self.folder / "tables").uri)

    def name(self, table_name: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self._database}.{table_name}"

    def attach(self, table_name: str) -> str:
        """Register an input table in this database and return its qualified name."""
        register_parquet_table(
            self.spark, self.name(table_name), f"{self._data_dir}/{table_name}.parquet"
        )
        return self.name(table_name)

    def read(self, table_name: str) -> DataFrame:
        """Register an input table and read it through the catalog."""
        return read_table(self.spark, self.attach(table_name))

    def copy_of(self, table_name: str, prefix: str = "stored") -> Table:
        """Create a writable shallow clone of an input table. Inputs are immutable, so no data needs to be copied."""
        return Table.clone(
            self.spark, self.name(f"{prefix}_{table_name}"), self.attach(table_name)
        )

    def create(self, table_name: str, schema: StructType | str) -> Table:
        """Create an empty table, replacing any existing table with the same name."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table.create_or_replace(self.spark, self.name(table_name), schema)

    def load(
        self,
        source_table: str,
        history: Table,
        spec: HistorySpec,
        run_date: date,
        mode: Mode,
    ) -> RunReport:
        """Load `source_table` (a qualified name) into a history table and record the run report."""
        report = load_table(
            self.spark, source_table, history.name, spec, run_date, mode
        )
        self.record("load", asdict(report))
        return report

    def record(self, step: str, report: Mapping[str, object]) -> None:
        """Write a step's report to a numbered JSON file in `reports`, even if the step was rejected."""
        file_name = f"{next(self._report_numbers):03d}-{step}.json"
        (self.folder / "reports").write_text(file_name, json.dumps(report, default=str))

    def stage(self) -> Stage:
        """Return the stage (landing directory) for incoming store files."""
        return Stage(self.spark, (self.folder / "stage").make().uri, STORE_FILES)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a streaming job."""
        return (self.folder / "checkpoint").uri
