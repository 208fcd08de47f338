"""Helpers for looking up and registering tables in the Spark catalog."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dimledger.functions.columns import quoted
from dimledger.sources.folders import Folder

_TABLE_NAME = re.compile(r"\w+(\.\w+)*", re.ASCII)


class UnknownTableError(LookupError):
    """Raised when no table with the given name exists."""


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified table or database name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Check whether a table or view exists. Return False for paths and for quoted or whitespace-padded names."""
    try:
        return bool(_TABLE_NAME.fullmatch(name)) and spark.catalog.tableExists(
            quote_qualified_name(name)
        )
    except AnalysisException:
        return False


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view using its current catalog schema."""
    if not table_exists(spark, name):
        raise UnknownTableError(f"there is no table {name!r}")
    return spark.table(quote_qualified_name(name))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at `location`, unless one with this name already exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(name)} LOCATION {sql_text(Folder.at(spark, location).uri)}"
    )


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet data as an external table, unless one with this name already exists."""
    location = sql_text(Folder.at(spark, path).uri)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(name)} USING parquet LOCATION {location}"
    )
