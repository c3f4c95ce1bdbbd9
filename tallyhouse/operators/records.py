"""Parse the JSON records of batches into typed rows using a fixed schema.

Declared keys become columns of their declared types. Everything else in a record is preserved, with
its original nesting, in the variant ``other_keys``. A response therefore cannot change a column's
type, and no schema inference is needed.

The expressions are generated as SQL strings from the declared record schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    LongType,
    StructField,
    StructType,
)

from tallyhouse.operators.responses import BATCH_COLUMNS
from tallyhouse.schemas import OTHER_KEYS, RECORD

# Name prefixes of the JSON types that each declared type can be cast from.
_NUMBERS = "'BIG', 'DEC', 'DOU'"
_JSON_TYPES = {
    "string": "'STR'",
    "boolean": "'BOO'",
    "double": _NUMBERS,
    "bigint": _NUMBERS,
}


def explode_batch_records(batches: DataFrame) -> DataFrame:
    """Return one row per record, with the ``parse_typed_records`` fields and ``BATCH_COLUMNS``."""
    record = explode(col("records").cast("array<variant>")).alias("record")
    records = batches.select(record, *BATCH_COLUMNS)
    return records.select(inline(array(expr(_record("record")))), *BATCH_COLUMNS)


def parse_typed_records() -> Column:
    """Parse a batch's ``records`` into an array of structs: declared fields, then ``other_keys``.

    A declared field is null unless its JSON type is compatible: a string for a string, true or false
    for a boolean, a number for a double and a whole number for a bigint. ``other_keys`` mirrors the
    record without the successfully parsed values; it is null if nothing remains.
    """
    return expr(
        f"transform(CAST(records AS array<variant>), record -> {_record('record')})"
    )


def _record(value: str) -> str:
    fields = "".join(f"read.typed.{name} AS {name}, " for name in RECORD.names)
    return _let_sql(
        "read",
        _split_variant_sql(value, RECORD),
        f"struct({fields}read.rest AS {OTHER_KEYS})",
    )


def _split_variant_sql(value: str, data_type: StructType | ArrayType) -> str:
    """Build SQL that splits a variant into the part ``typed`` as ``data_type`` and the ``rest``."""
    is_array = isinstance(data_type, ArrayType)
    parsed = f"try_cast({value} AS {'array<variant>' if is_array else 'map<string, variant>'})"
    split_or_null = _let_sql(
        "parsed",
        parsed,
        _split_array_sql(data_type) if is_array else _split_object_sql(data_type),
    )
    split = f"coalesce({split_or_null}, named_struct('typed', NULL, 'rest', {_normalize_null_sql(value)}))"
    if not is_array:
        return split
    # Fast path: most arrays match their declared schema exactly and can be cast directly.
    direct_cast = f"named_struct('typed', CAST({value} AS {data_type.simpleString()}), 'rest', NULL)"
    return f"IF(schema_of_variant({value}) = '{_variant_schema_string(data_type)}', {direct_cast}, {split})"


def _split_object_sql(data_type: StructType) -> str:
    parsed_fields, typed_fields, cases = zip(*map(_split_field_sql, data_type))
    unparsed_fields = f"""map_filter(
        transform_values(parsed, (name, member) -> CASE name {" ".join(cases)} ELSE member END),
        (name, member) -> member IS NOT NULL)"""
    rest = _let_sql(
        "remains",
        unparsed_fields,
        "IF(size(remains) > 0, to_variant_object(remains), NULL)",
    )
    result_struct = (
        f"named_struct('typed', struct({', '.join(typed_fields)}), 'rest', {rest})"
    )
    split = _let_sql("members", f"struct({', '.join(parsed_fields)})", result_struct)
    return f"IF(parsed IS NULL, NULL, {split})"


def _split_field_sql(field: StructField) -> tuple[str, str, str]:
    """Build SQL fragments that parse a field, select its typed value and select its remainder."""
    name = field.name
    value = f"parsed['{field.name}']"
    field_ref = f"members.{field.name}"
    if isinstance(field.dataType, AtomicType):
        parsed = _cast_scalar_sql(value, field.dataType)
        typed = field_ref
        rest = f"IF({field_ref} IS NULL, {_normalize_null_sql('member')}, NULL)"
    else:
        parsed = _split_variant_sql(value, field.dataType)
        typed = f"{field_ref}.typed"
        rest = f"{field_ref}.rest"
    return f"{parsed} AS {name}", f"{typed} AS {name}", f"WHEN '{name}' THEN {rest}"


def _split_array_sql(data_type: ArrayType) -> str:
    items = f"transform(parsed, item -> {_split_variant_sql('item', data_type.elementType)})"
    rest = "IF(exists(items, item -> item.rest IS NOT NULL), to_variant_object(items.rest), NULL)"
    result_struct = f"named_struct('typed', items.typed, 'rest', {rest})"
    return _let_sql("items", items, f"IF(items IS NULL, NULL, {result_struct})")


def _normalize_null_sql(value: str) -> str:
    return f"IF(is_variant_null({value}), NULL, {value})"


def _cast_scalar_sql(value: str, data_type: DataType) -> str:
    typed = f"try_cast({value} AS {data_type.simpleString()})"
    is_compatible = f"left(schema_of_variant({value}), 3) IN ({_JSON_TYPES[data_type.simpleString()]})"
    if isinstance(data_type, LongType):
        is_compatible += f" AND {typed} = try_cast({value} AS decimal(38, 18))"
    return f"IF({is_compatible}, {typed}, NULL)"


def _variant_schema_string(data_type: DataType) -> str:
    """Return the string that ``schema_of_variant`` produces for JSON of this type."""
    if isinstance(data_type, StructType):
        fields = (
            f"{name}: {_variant_schema_string(data_type[name].dataType)}"
            for name in sorted(data_type.names)
        )
        return f"OBJECT<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_variant_schema_string(data_type.elementType)}>"
    return data_type.simpleString().upper()


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
