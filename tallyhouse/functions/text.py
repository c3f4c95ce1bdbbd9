"""String formatting for CSV files, spreadsheet cells and receipts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    struct,
    to_csv,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StructType,
    TimestampType,
    VariantType,
)

from tallyhouse.functions.instants import MICROS_PER_SECOND, UTC

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# Options that make Spark's CSV and JSON writers preserve microsecond precision.
TIME_FORMAT_OPTIONS = {
    "timeZone": UTC,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def format_timestamp(
    ts: Column, zone: str = UTC, pattern: str = TIMESTAMP_FORMAT
) -> Column:
    """Format a timestamp as local time in ``zone``, with the UTC offset in effect at that time."""
    # to_csv accepts a time zone, whereas date_format always uses the session time zone.
    formatted = to_csv(struct(ts), {"timeZone": zone, "timestampFormat": pattern})
    return when(ts.isNotNull(), formatted)


def format_iso_timestamp(ts: Column, zone: str) -> Column:
    """Format a timestamp as ISO 8601, omitting fractional seconds when they are zero."""
    is_whole_second = unix_micros(ts) % MICROS_PER_SECOND == 0
    without_micros = format_timestamp(ts, zone, "yyyy-MM-dd'T'HH:mm:ssxxx")
    with_micros = format_timestamp(ts, zone, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return when(is_whole_second, without_micros).otherwise(with_micros)


def format_json(value: Column | str) -> Column:
    """Serialize a struct, array or map as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false", **TIME_FORMAT_OPTIONS})


def to_flat_value(value: Column, dtype: DataType) -> Column:
    """Convert a value to a scalar, encoding nested types as JSON and binary as hexadecimal."""
    if isinstance(dtype, StructType | ArrayType | MapType | VariantType):
        return format_json(value)
    if isinstance(dtype, BinaryType):
        return F.hex(value)
    return value.cast("string") if isinstance(dtype, NullType) else value


def format_cell(value: Column, dtype: DataType) -> Column:
    """Format a value as literal text for a spreadsheet cell. Null becomes an empty string."""
    if isinstance(dtype, TimestampType):
        formatted = format_timestamp(value)
    else:
        formatted = to_flat_value(value, dtype).cast("string")
    return coalesce(formatted, lit(""))
