"""Row fingerprints for checking whether two rows are equal."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
    VariantType,
)

from dimledger.functions.columns import column

_NULL_TOKEN = "-"


def row_fingerprint(schema: StructType, names: Iterable[str]) -> Column:
    """Return the 64-character SHA-256 hex digest of the named columns, sorted by name.

    Values are length-prefixed and null has a dedicated token, so a null, an empty string
    and text shifted into an adjacent column all produce different fingerprints.
    """
    encoded_values = [
        _encode_value(column(name), schema[name].dataType)
        for name in sorted(names, key=str.lower)
    ]
    return F.sha2(F.concat(*encoded_values), 256)


def _encode_value(value: Column, data_type: DataType) -> Column:
    serialized = _text(value, data_type)
    length_prefixed = F.concat(
        F.octet_length(serialized).cast("string"), F.lit(":"), serialized
    )
    return F.when(value.isNull(), _NULL_TOKEN).otherwise(length_prefixed)


def _text(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return F.concat(
                *(
                    _encode_value(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        case ArrayType(elementType=item_type):
            return F.array_join(
                F.transform(value, lambda item: _encode_value(item, item_type)), ""
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            entries = F.transform(
                F.map_entries(value), lambda entry: _encode_value(entry, entry_type)
            )
            return F.array_join(F.sort_array(entries), "")
        case FloatType() | DoubleType():
            return (
                F.when(value == 0, 0.0).otherwise(value.cast("double")).cast("string")
            )
        case TimestampType():
            return F.unix_micros(value).cast("string")
        case BinaryType():
            return F.hex(value)
        case VariantType():
            return F.to_json(value)
        case _:
            return value.cast("string")
