"""Dates as epoch days, so that unbounded endpoints support ordinary comparison and arithmetic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dimledger.functions.columns import column

UNBOUNDED_START = -1_000_000_000
UNBOUNDED_END = 1_000_000_000

_EPOCH = date(1970, 1, 1)


def date_literal(day: date | None) -> Column:
    """Return a typed date literal that is independent of the time zone."""
    return F.lit(day and day.isoformat()).cast("date")


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching `unix_date`."""
    return (day - _EPOCH).days


def bound_as_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, or to null for an unbounded endpoint."""
    return F.date_from_unix_date(
        F.when((epoch_day > UNBOUNDED_START) & (epoch_day < UNBOUNDED_END), epoch_day)
    )


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format all date columns as yyyy-MM-dd strings, for consumers whose date type cannot represent year 9999."""
    date_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return df.withColumns({name: column(name).cast("string") for name in date_columns})
