"""Plain Python reference implementation of a history load, to test the Spark jobs against. Rows are dictionaries."""

from collections import Counter
from datetime import date, timedelta
from typing import NamedTuple

from dimledger import HistorySpec


class LoadResult(NamedTuple):
    rows: list[dict]
    return_code: int
    inserted: int
    updated: int


def same(left, right) -> bool:
    return left == right or (left != left and right != right)


def load(
    source: list[dict],
    history: list[dict],
    spec: HistorySpec,
    load_date: date,
    full: bool,
) -> LoadResult:
    def get_key(row):
        return tuple(row[name] for name in spec.keys)

    def is_current(row):
        return row[spec.end] in (None, spec.open_end)

    def has_invalid_keys(rows):
        return any(
            count > 1 or None in values
            for values, count in Counter(map(get_key, rows)).items()
        )

    def has_invalid_dates(row):
        ends_too_late = not is_current(row) and (
            row[spec.end] >= load_date or row[spec.end] > (spec.open_end or date.max)
        )
        return ends_too_late or (row[spec.start] or date.min) > load_date

    def with_scd_columns(row, end, flag, **overrides):
        return (
            row | overrides | {spec.end: end} | ({spec.flag: flag} if spec.flag else {})
        )

    if (
        has_invalid_keys(source)
        or has_invalid_keys(filter(is_current, history))
        or any(map(has_invalid_dates, history))
    ):
        return LoadResult(history, -1, 0, 0)

    source_by_key = {get_key(row): row for row in source}
    current_by_key = {get_key(row): row for row in history if is_current(row)}
    changes = {}
    for key in source_by_key.keys() | current_by_key.keys():
        new, old = source_by_key.get(key), current_by_key.get(key)
        if new and old and all(same(new[name], old[name]) for name in new):
            continue
        if old and (new or full):
            changes[key, old[spec.start]] = with_scd_columns(
                old, load_date - timedelta(days=1), "N"
            )
        if new:
            changes[key, load_date] = with_scd_columns(
                new, spec.open_end, "Y", **{spec.start: load_date}
            )

    versions = {(get_key(row), row[spec.start]): row for row in history}
    n_updated = len(changes.keys() & versions.keys())
    return LoadResult(
        list((versions | changes).values()), 0, len(changes) - n_updated, n_updated
    )
