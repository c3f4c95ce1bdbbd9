"""Build the Arrow table for a batch file, with a schema inferred as for other bucket files."""

import json
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type

from tallyhouse.schemas import OTHER_KEYS, RECORD

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

_DECLARED_TYPES = {field.name: to_arrow_type(field.dataType) for field in RECORD}
# Parquet readers reject columns nested much deeper than this.
_MAX_NESTING_DEPTH = 24


def build_batch_table(
    records: pa.StructArray, firm_id: int, epoch_micros: int
) -> pa.Table:
    """Add batch metadata to typed records and expand their ``other_keys`` JSON into columns.

    Extra fields that have no common Parquet type, or are named ``firm_id``, stay nested in the
    JSON column ``other_keys_json``. Any existing ``ingestion_ts`` is overwritten. A declared column
    is converted to Python objects only if it contains an undeclared nested field.
    """
    fields = dict(zip(records.type.names, records.flatten()))
    columns = {
        name: pa.array(fields[name], dtype) for name, dtype in _DECLARED_TYPES.items()
    }
    columns["firm_id"] = pa.repeat(pa.scalar(firm_id, pa.int64()), len(records))
    columns["ingestion_ts"] = pa.repeat(
        pa.scalar(epoch_micros, TIMESTAMP_TYPE), len(records)
    )

    extras = [
        json.loads(text) if text else {} for text in fields[OTHER_KEYS].to_pylist()
    ]
    extra_dicts = [extra if isinstance(extra, dict) else {} for extra in extras]
    handled_keys = {"ingestion_ts"}
    for name in sorted(
        {name for extra in extra_dicts for name in extra} - {"firm_id", *handled_keys}
    ):
        typed_values = (
            fields[name].to_pylist() if name in fields else [None] * len(records)
        )
        values = [
            _merge_undeclared_keys(value, extra.get(name))
            for value, extra in zip(typed_values, extra_dicts)
        ]
        with suppress(pa.ArrowException, OverflowError, TypeError):
            columns[name] = pa.array(
                values, _infer_arrow_type(values, _DECLARED_TYPES.get(name))
            )
            handled_keys.add(name)
    for extra in extra_dicts:
        for name in handled_keys.intersection(extra):
            del extra[name]
    if any(extra != {} for extra in extras):
        extras_json = [None if extra == {} else json.dumps(extra) for extra in extras]
        columns[f"{OTHER_KEYS}_json"] = pa.array(extras_json)
    return pa.table(columns)


def _merge_undeclared_keys(typed: Any, rest: Any) -> Any:
    """Recursively merge the undeclared fields in ``rest`` back into the ``typed`` value."""
    if isinstance(typed, dict) and isinstance(rest, dict):
        return {
            name: _merge_undeclared_keys(typed.get(name), rest.get(name))
            for name in typed | rest
        }
    if isinstance(typed, list) and isinstance(rest, list):
        return list(map(_merge_undeclared_keys, typed, rest))
    return typed if rest is None else rest


def _infer_arrow_type(
    values: list, declared_type: pa.DataType | None, depth: int = 0
) -> pa.DataType:
    """Infer a common type for JSON values that extends ``declared_type`` or raise ``TypeError``."""
    values = [value for value in values if value is not None]
    value_types = {float if type(value) is int else type(value) for value in values}
    if len(value_types) > 1 or depth > _MAX_NESTING_DEPTH:
        raise TypeError("The values are of mixed types or nested too deeply.")
    if value_types == {dict} and (
        declared_type is None or pa.types.is_struct(declared_type)
    ):
        field_types = {field.name: field.type for field in declared_type or []}
        if not (
            names := dict.fromkeys(
                [*field_types, *(name for value in values for name in value)]
            )
        ):
            raise TypeError("Parquet has no struct without fields.")
        fields = ((name, [value.get(name) for value in values]) for name in names)
        return pa.struct(
            {
                name: _infer_arrow_type(field_values, field_types.get(name), depth + 1)
                for name, field_values in fields
            }
        )
    if value_types == {list} and (
        declared_type is None or pa.types.is_list(declared_type)
    ):
        items = [item for value in values for item in value]
        return pa.list_(
            _infer_arrow_type(
                items, declared_type and declared_type.value_type, depth + 1
            )
        )
    if declared_type == pa.int64() and not all(type(value) is int for value in values):
        raise TypeError("A declared whole number is something else.")
    if declared_type == pa.float64() and value_types - {float}:
        raise TypeError("A declared number is something else.")
    return declared_type or pa.infer_type(values)
