"""Helpers for aligning DataFrames to a declared schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dimledger.functions.columns import column, resolve_column_name

# Spark reads a catalog's CHAR and VARCHAR columns as strings and stores the declared type under this metadata key.
_DECLARED_TYPE = "__CHAR_VARCHAR_TYPE_STRING"

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_EXACT_DOUBLE_DIGITS = 15


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order, name casing and types of `schema`, dropping any others.

    A lossy integer or decimal cast fails the job instead of silently overflowing or rounding.
    """
    names = df.columns
    lossy_cast_checks = build_lossy_cast_checks(df.schema, schema)

    def align_column(field: StructField) -> Column:
        value = column(resolve_column_name(field.name, names) or field.name)
        if field.name in lossy_cast_checks:
            value = F.when(
                lossy_cast_checks[field.name],
                F.raise_error(f"a value does not fit {field.name}"),
            ).otherwise(value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(align_column, schema.toNullable()))


def build_lossy_cast_checks(
    source: StructType, target: StructType
) -> dict[str, Column]:
    """Map each target column that needs a narrowing cast to a predicate that is true where the cast loses data."""
    checks = {}
    for field in target:
        name = resolve_column_name(field.name, source.names)
        if name and is_narrowing_cast(source[name].dataType, field.dataType):
            round_trip = (
                column(name).try_cast(field.dataType).try_cast(source[name].dataType)
            )
            checks[field.name] = ~round_trip.eqNullSafe(column(name))
    return checks


def is_narrowing_cast(source: DataType, target: DataType) -> bool:
    """Return whether both types are integer or decimal and `target` cannot represent every `source` value."""
    return all(
        isinstance(dtype, IntegralType | DecimalType) for dtype in (source, target)
    ) and not is_widening_cast(source, target)


def align_for_write(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply `align` and pad CHAR columns for writing. Strings that exceed their declared length fail the write."""

    def enforce_length(name: str, limit: int) -> Column:
        length_error = F.raise_error(f"{name} exceeds {limit} characters")
        return F.when(F.length(column(name)) > limit, length_error).otherwise(
            column(name)
        )

    checks = {
        name: enforce_length(name, limit)
        for name, limit in get_length_limits(schema).items()
    }
    return pad_char_columns(
        align(df, replace_char_varchar_with_string(schema)).withColumns(checks), schema
    )


def pad_char_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Right-pad the CHAR columns of `schema` with spaces to match their stored form. Values are never truncated."""
    widths = {
        resolve_column_name(name, df.columns): width
        for name, width in _get_declared_lengths(schema, "char").items()
    }
    padded = {
        name: F.rpad(
            column(name), F.greatest(F.length(column(name)), F.lit(width)), " "
        )
        for name, width in widths.items()
        if name
    }
    return df.withColumns(padded)


def get_length_limits(schema: StructType) -> dict[str, int]:
    """Return the declared length of each CHAR and VARCHAR column."""
    return _get_declared_lengths(schema, "char") | _get_declared_lengths(
        schema, "varchar"
    )


def _get_declared_lengths(schema: StructType, type_name: str) -> dict[str, int]:
    declared_types = {
        field.name: field.metadata.get(_DECLARED_TYPE, field.dataType.simpleString())
        for field in schema
    }
    matches = {
        name: re.fullmatch(rf"{type_name}\((\d+)\)", type_ddl)
        for name, type_ddl in declared_types.items()
    }
    return {name: int(match[1]) for name, match in matches.items() if match}


def replace_char_varchar_with_string(schema: StructType) -> StructType:
    """Return the schema with CHAR and VARCHAR columns as strings, which is how DataFrames represent them."""
    string_fields = {
        name: StructField(name, StringType()) for name in get_length_limits(schema)
    }
    return StructType(
        [string_fields.get(field.name, field) for field in schema.toNullable()]
    )


def is_widening_cast(source: DataType, target: DataType) -> bool:
    """Return whether every `source` value can be cast to `target` without loss."""
    match source, target:
        case NullType(), _:
            return True
        case ArrayType(), ArrayType():
            return is_widening_cast(source.elementType, target.elementType)
        case MapType(), MapType():
            return is_widening_cast(
                source.keyType, target.keyType
            ) and is_widening_cast(source.valueType, target.valueType)
        case StructType(), StructType():
            return len(source) == len(target) and all(
                left.name.lower() == right.name.lower()
                and is_widening_cast(left.dataType, right.dataType)
                for left, right in zip(source, target)
            )
        case IntegralType(), IntegralType():
            return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
        case IntegralType(), DoubleType():
            return _INTEGER_DIGITS[source] <= _EXACT_DOUBLE_DIGITS
        case IntegralType(), DecimalType():
            return _INTEGER_DIGITS[source] <= target.precision - target.scale
        case DecimalType(), DecimalType():
            return (
                0 <= target.scale - source.scale <= target.precision - source.precision
            )
        case (FloatType(), DoubleType()) | (DateType(), TimestampNTZType()):
            return True
        case StringType(), StringType():
            return True
        case _:
            return source == target
