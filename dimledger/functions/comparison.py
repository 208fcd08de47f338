"""Exact comparison of values of any type.

Spark's `hash` and `xxhash64` skip nulls and can collide, so they are not used for change
detection. Null-safe equality also treats NaN as equal to NaN and 0.0 as equal to -0.0, at any nesting level.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def is_distinct_from(left: Column, right: Column, data_type: DataType) -> Column:
    """Test two values of the same type for null-safe inequality. The result is never null."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize a value so Spark can compare it, converting maps to sorted entries and variants to JSON."""
    if _is_orderable(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)
