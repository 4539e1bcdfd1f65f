"""Estimate in-memory row sizes, independent of on-disk compression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from locuslake.functions.sqltext import quoted

# Fixed-width slot per field in a Spark row. Strings and nested values need additional space.
SLOT_BYTES = 8


def _estimate_value_bytes(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_sizes = [f"coalesce(octet_length({value}), 0)"]
        case StructType():
            payload_sizes = [
                _estimate_value_bytes(f"{value}.{quoted(f.name)}", f.dataType)
                for f in data_type
            ]
        case ArrayType():
            element_size = _estimate_value_bytes("element", data_type.elementType)
            payload_sizes = [
                f"coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
            ]
        case MapType():
            payload_sizes = [
                _estimate_value_bytes(
                    f"map_keys({value})", ArrayType(data_type.keyType)
                ),
                _estimate_value_bytes(
                    f"map_values({value})", ArrayType(data_type.valueType)
                ),
            ]
        case _:
            payload_sizes = []
    return f"({' + '.join([f'{SLOT_BYTES}L', *payload_sizes])})"


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of each row with this schema."""
    field_sizes = [
        _estimate_value_bytes(quoted(field.name), field.dataType) for field in schema
    ]
    return F.expr(" + ".join([f"{SLOT_BYTES}L", *field_sizes]))
