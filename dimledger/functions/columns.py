"""Helpers for referencing columns by literal name, including names with special characters."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name; dots are not treated as nested field access."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def pack(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return F.struct(*columns(names))


def unpack_struct(struct: Column, names: Iterable[str]) -> list[Column]:
    """Extract the named struct fields as top-level columns."""
    return [struct[name].alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def resolve_column_name(name: str | None, names: Iterable[str]) -> str | None:
    """Return the first case-insensitive match for `name` in `names`, or None if there is no match."""
    if name is None:
        return None
    return next(
        (candidate for candidate in names if candidate.lower() == name.lower()), None
    )
