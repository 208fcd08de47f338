"""SCD Type 2 history table specification and the predicates derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from dimledger.functions.columns import column, columns, resolve_column_name
from dimledger.functions.days import UNBOUNDED_END, UNBOUNDED_START, date_literal

FAR_FUTURE = date(9999, 12, 31)

# Active flag values for current and closed versions.
ACTIVE = "Y"
INACTIVE = "N"


class Mode(StrEnum):
    """A delta load leaves keys that the source lacks alone; a full refresh closes them."""

    DELTA = "delta"
    FULL = "full"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a mode name, ignoring case and surrounding whitespace. Raise ValueError if it is unknown."""
        return cls(text.strip().lower())

    @classmethod
    def as_typed(cls, text: str) -> Self:
        """Parse operator input, defaulting to DELTA so that only an explicit "full" can close missing keys."""
        return cls.FULL if text.strip().lower() == cls.FULL else cls.DELTA


@dataclass(frozen=True)
class HistorySpec:
    """The business key, audit columns and end-date sentinel of an SCD Type 2 history table.

    A version is identified by its key and start date and is valid from `start` through `end`,
    both inclusive. A null start is unbounded. A version is current if its end is null or `open_end`.
    The active flag is written if the table has one, but is informational only. Start and end may be
    timestamps, in which case they are cast to dates on read and loads write them as midnight.

    A key has at most one version per day, so its version count is bounded by the number of days
    regardless of table size. This makes it safe to partition a window by key.
    """

    keys: Sequence[str]
    start: str = "start_date"
    end: str = "end_date"
    flag: str | None = "active_flag"
    open_end: date | None = FAR_FUTURE

    def __post_init__(self) -> None:
        keys = [self.keys] if isinstance(self.keys, str) else list(self.keys)
        object.__setattr__(
            self,
            "keys",
            tuple(dict.fromkeys(resolve_column_name(key, keys) for key in keys)),
        )

    def resolve(self, column_names: Sequence[str]) -> Self:
        """Return this spec with its names resolved against `column_names`, dropping the flag if it is missing."""
        return replace(
            self,
            keys=[resolve_column_name(key, column_names) or key for key in self.keys],
            start=resolve_column_name(self.start, column_names) or self.start,
            end=resolve_column_name(self.end, column_names) or self.end,
            flag=resolve_column_name(self.flag, column_names),
        )

    @property
    def audit(self) -> list[str]:
        """The names of the audit columns."""
        return [self.start, self.end] + ([self.flag] if self.flag else [])

    def business(self, column_names: Sequence[str]) -> list[str]:
        """Return `column_names` without the audit columns."""
        return [
            name
            for name in column_names
            if resolve_column_name(name, self.audit) is None
        ]

    def tracked(self, column_names: Sequence[str]) -> list[str]:
        """Return the non-key business columns. A change to any of them opens a new version."""
        return [
            name
            for name in self.business(column_names)
            if resolve_column_name(name, self.keys) is None
        ]

    def history_schema(self, staging_schema: StructType) -> StructType:
        """Return the staging schema with the audit columns appended."""
        audit_types = (DateType(), DateType(), StringType())
        return StructType(
            [
                *staging_schema,
                *(
                    StructField(name, data_type)
                    for name, data_type in zip(self.audit, audit_types)
                ),
            ]
        )

    def start_day(self) -> Column:
        """Return the start column cast to a date."""
        return column(self.start).cast("date")

    def end_day(self) -> Column:
        """Return the end column cast to a date."""
        return column(self.end).cast("date")

    def is_current(self) -> Column:
        """Return a null-safe predicate for current versions."""
        return column(self.end).isNull() | self.end_day().eqNullSafe(
            date_literal(self.open_end)
        )

    def starts_on(self, day: date) -> Column:
        """Return a null-safe predicate for versions starting exactly on `day` (at midnight, as a load writes it)."""
        return column(self.start).eqNullSafe(date_literal(day))

    def first_day(self) -> Column:
        """Return the start date in days since the epoch, or UNBOUNDED_START if it is null."""
        return F.coalesce(F.unix_date(self.start_day()), F.lit(UNBOUNDED_START))

    def last_day(self) -> Column:
        """Return the end date in days since the epoch, or UNBOUNDED_END if it is null."""
        return F.coalesce(F.unix_date(self.end_day()), F.lit(UNBOUNDED_END))

    def has_days(self) -> Column:
        """Return a predicate excluding versions that end before they start, e.g. opened and deleted on the same day."""
        return self.first_day() <= self.last_day()

    def reaches(self, range_start: date, range_end: date) -> Column:
        """Return a predicate for versions that overlap the inclusive date range. Supports predicate pushdown."""
        start, end = self.start_day(), self.end_day()
        has_started = start.isNull() | (start <= date_literal(range_end))
        return has_started & (end.isNull() | (end >= date_literal(range_start)))

    def by_key(self) -> WindowSpec:
        """Return a window partitioned by business key."""
        return Window.partitionBy(*columns(self.keys))

    def by_start(self) -> WindowSpec:
        """Return a window partitioned by business key and ordered by start, oldest first."""
        return self.by_key().orderBy(column(self.start))
