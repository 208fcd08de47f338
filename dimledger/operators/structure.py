"""Schema validation for loads, without reading source or target data."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dimledger.functions.schemas import is_narrowing_cast, is_widening_cast
from dimledger.spec import HistorySpec


class ValidationIssue(NamedTuple):
    """A rule violation that causes a load to be rejected."""

    rule: str
    detail: str
    violations: int = 1

    def __str__(self) -> str:
        return f"{self.rule}: {self.detail}"


class StructureError(ValueError):
    """Raised when the source schema, history schema and spec are incompatible."""


def validate_schema(source: StructType, target: StructType, spec: HistorySpec) -> None:
    """Raise a StructureError listing all schema issues, if any are found."""
    if issues := find_schema_issues(source, target, spec):
        raise StructureError("; ".join(map(str, issues)))


def find_schema_issues(
    source: StructType, target: StructType, spec: HistorySpec
) -> list[ValidationIssue]:
    """Return all column and type issues that block a load. Column names are case-insensitive."""
    source_types = {field.name.lower(): field.dataType for field in source}
    target_types = {field.name.lower(): field.dataType for field in target}
    issues = list(_find_audit_column_issues(target_types, spec))
    if not spec.keys:
        issues.append(
            ValidationIssue("key_count", "at least one key column is required")
        )

    keys = {key.lower() for key in spec.keys}
    business_cols = set(spec.business(list(target_types)))
    type_pairs = {
        name: (source_types[name], target_types[name])
        for name in business_cols & source_types.keys()
    }
    issues += _issues_for_columns(
        "key_not_in_source", "the source lacks", keys - source_types.keys()
    )
    issues += _issues_for_columns(
        "key_not_in_target", "the target lacks", keys - target_types.keys()
    )
    issues += _issues_for_columns(
        "column_mismatch", "only one side has", business_cols ^ source_types.keys()
    )
    issues += _issues_for_columns(
        "column_type",
        "the target's type cannot hold the source's values of",
        [
            name
            for name, types in type_pairs.items()
            if not (is_widening_cast(*types) or is_narrowing_cast(*types))
        ],
    )
    return issues


def _find_audit_column_issues(
    target_types: Mapping[str, DataType], spec: HistorySpec
) -> Iterator[ValidationIssue]:
    for rule, name in (("start_column", spec.start), ("end_column", spec.end)):
        if name.lower() not in target_types:
            yield ValidationIssue(rule, f"the target has no column {name!r}")
        elif not isinstance(
            target_types[name.lower()], DateType | TimestampType | TimestampNTZType
        ):
            yield ValidationIssue(rule, f"{name!r} is no date or timestamp column")
    if spec.start.lower() == spec.end.lower() and spec.end.lower() in target_types:
        yield ValidationIssue(
            "audit_columns", "start and end must be different columns"
        )
    if spec.flag and not isinstance(
        target_types.get(spec.flag.lower()), StringType | None
    ):
        yield ValidationIssue("flag_column", f"{spec.flag!r} is no text column")


def _issues_for_columns(
    rule: str, message_prefix: str, names: Iterable[str]
) -> list[ValidationIssue]:
    names = sorted(names)
    return (
        [ValidationIssue(rule, f"{message_prefix} {','.join(names)}", len(names))]
        if names
        else []
    )


def validate_load_calls(
    calls: DataFrame, tables: Mapping[str, Sequence[str]], max_keys: int
) -> DataFrame:
    """Validate recorded load calls against the column names in `tables`.

    `calls` has the columns source_table, target_table, key_columns, start_column, end_column and
    flag_column. Returns one row per call and violated rule, with `rule` and, where applicable,
    the sorted offending columns in `column_names`.
    """
    columns_by_table = F.map_from_arrays(
        F.array(*(F.lit(table.lower()) for table in tables)),
        F.array(
            *(
                F.array(*(F.lit(name.lower()) for name in names))
                for names in tables.values()
            )
        ),
    ).cast("map<string, array<string>>")

    def normalize(name: Column | str) -> Column:
        return F.lower(F.coalesce(name, F.lit("")))

    def build_issue(
        rule: str, is_violated: Column, invalid_cols: Column | None = None
    ) -> Column:
        names = (
            F.lit(None).cast("string")
            if invalid_cols is None
            else F.array_join(F.sort_array(invalid_cols), ",")
        )
        return F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), names.alias("column_names")),
        )

    source, target = (
        F.try_element_at(columns_by_table, normalize(name))
        for name in ("source_table", "target_table")
    )
    start, end, flag = (
        normalize(name) for name in ("start_column", "end_column", "flag_column")
    )
    keys = F.array_distinct(
        F.transform(F.coalesce("key_columns", F.array()), lambda key: normalize(key))
    )
    has_valid_key_count = F.size(keys).between(1, max_keys)
    not_in_source = F.array_except(keys, source)
    not_in_target = F.array_except(keys, target)
    business_cols = F.array_except(target, F.array(start, end, flag))
    mismatched_cols = F.concat(
        F.array_except(source, business_cols), F.array_except(business_cols, source)
    )

    issues = F.when(
        source.isNull() | target.isNull(),
        F.array(build_issue("unknown_table", F.lit(True))),
    ).otherwise(
        F.array(
            build_issue("start_column", ~F.array_contains(target, start)),
            build_issue("end_column", ~F.array_contains(target, end)),
            build_issue("key_count", ~has_valid_key_count),
            build_issue(
                "key_not_in_source",
                has_valid_key_count & (F.size(not_in_source) > 0),
                not_in_source,
            ),
            build_issue(
                "key_not_in_target",
                has_valid_key_count & (F.size(not_in_target) > 0),
                not_in_target,
            ),
            build_issue(
                "column_mismatch", F.size(mismatched_cols) > 0, mismatched_cols
            ),
        )
    )
    return calls.select("*", F.inline(F.array_compact(issues)))
