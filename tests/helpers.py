"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dimledger import Buckets, HistorySpec, Table
from dimledger.sources.literals import create_local_df

STORES = HistorySpec(["store_id"])
STAGING = "store_id string, location string, value bigint"
HISTORY_SCHEMA = f"{STAGING}, start_date date, end_date date, active_flag string"

# Two snapshots of five sample stores. The second has two updates, one delete and one insert.
FIRST_BATCH = [
    ("A0001", "London", 1000),
    ("B0001", "US", 2000),
    ("C0001", "Southampton", 2500),
    ("D0001", "Leeds", 1500),
    ("E0001", "London", 3500),
]
SECOND_BATCH = [
    ("A0001", "London", 1000),
    ("B0001", "US", 2200),
    ("C0001", None, 2500),
    ("D0001", "Leeds", 1500),
    ("F0001", "York", 900),
]


def october_date(day: int) -> date:
    return date(2022, 10, day)


def staging(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, STAGING)


def history(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, HISTORY_SCHEMA)


def stored(
    spark,
    name: str,
    rows=(),
    schema: str = HISTORY_SCHEMA,
    buckets: Buckets | None = None,
) -> Table:
    table = Table.create(spark, name, StructType.fromDDL(schema), buckets)
    if rows:
        table.append(create_local_df(spark, rows, schema))
    return table


def to_multiset(rows) -> Counter:
    """Convert a table, DataFrame or iterable of rows to a multiset of tuples."""
    rows = rows.read() if isinstance(rows, Table) else rows
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection
