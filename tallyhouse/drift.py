"""Schema drift handling. Each batch's schema is inferred separately, so conflicts are common."""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    raise_error,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse import schemas


def widen(left: DataType, right: DataType) -> DataType:
    """Return a common supertype of ``left`` and ``right``.

    Struct fields are unioned by name, ``NullType`` takes the other side's type, mixed integral
    types widen to long, other mixed numerics to double, and any other conflict to string.
    """
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = _get_field_types(left)
        for field in right:
            fields[field.name] = widen(
                fields.get(field.name, NullType()), field.dataType
            )
        return _build_struct_type(fields)
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(widen(left.elementType, right.elementType))
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def apply_declared_types(
    dtype: DataType, declared: DataType | None = schemas.SNAPSHOT
) -> DataType:
    """Replace the numeric and null types in ``dtype`` with their declared types, where compatible.

    pandas writes an id column as doubles if any id is null, which must not widen all ids to double.
    """
    if isinstance(dtype, StructType) and isinstance(declared, StructType):
        declared_fields = _get_field_types(declared)
        return _build_struct_type(
            {
                field.name: apply_declared_types(
                    field.dataType, declared_fields.get(field.name)
                )
                for field in dtype
            }
        )
    if isinstance(dtype, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(apply_declared_types(dtype.elementType, declared.elementType))
    both_numeric = isinstance(dtype, NumericType) and isinstance(declared, NumericType)
    return (
        declared
        if both_numeric or (declared and isinstance(dtype, NullType))
        else dtype
    )


def to_storable_type(dtype: DataType) -> DataType:
    """Recursively replace ``NullType`` and empty structs in ``dtype`` with ``StringType``."""
    if isinstance(dtype, ArrayType):
        return ArrayType(to_storable_type(dtype.elementType))
    if isinstance(dtype, StructType) and dtype.fields:
        return _build_struct_type(
            {field.name: to_storable_type(field.dataType) for field in dtype}
        )
    return StringType() if isinstance(dtype, NullType | StructType) else dtype


def disambiguate_field_names(
    dtype: DataType, known: DataType | None = None
) -> DataType:
    """Add a suffix to each field name that is empty or differs from another only by case.

    Spark resolves names case-insensitively. The spelling in ``known``, or else the first one seen,
    is left unchanged.
    """
    if isinstance(dtype, ArrayType):
        known_element = known.elementType if isinstance(known, ArrayType) else None
        return ArrayType(disambiguate_field_names(dtype.elementType, known_element))
    if not isinstance(dtype, StructType):
        return dtype
    known_fields = _get_field_types(known) if isinstance(known, StructType) else {}
    canonical_names = {name.lower(): name for name in known_fields}
    fields = {}
    for field in dtype:
        is_canonical = (
            field.name
            and canonical_names.setdefault(field.name.lower(), field.name) == field.name
        )
        name = (
            field.name
            if is_canonical
            else f"{field.name}_{make_name_suffix(field.name)}"
        )
        fields[name] = disambiguate_field_names(field.dataType, known_fields.get(name))
    return _build_struct_type(fields)


def make_name_suffix(name: str) -> str:
    """Return a short hash of ``name`` that is stable across runs."""
    return f"{zlib.crc32(name.encode()):08x}"


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching fields by name at any depth. Missing fields are null."""
    source_fields = _get_field_types(df.schema)
    return df.select(
        *(
            cast_by_name(
                column_named(name), source_fields.get(name), target_type
            ).alias(name)
            for name, target_type in _get_field_types(schema).items()
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def union_widened(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames after widening both to a common schema."""
    schema = apply_declared_types(widen(left.schema, right.schema))
    return conform_to_schema(left, schema).union(conform_to_schema(right, schema))


def cast_by_name(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    """Cast ``value``, matching struct fields by name. Lossy integral/fractional casts fail."""
    if source_type is None or isinstance(source_type, NullType):
        return lit(None).cast(target_type)
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        source_fields = _get_field_types(source_type)
        fields = [
            cast_by_name(value[name], source_fields.get(name), dtype).alias(name)
            for name, dtype in _get_field_types(target_type).items()
        ]
        return when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: cast_by_name(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, IntegerType) and isinstance(
        target_type, StructType | ArrayType
    ):
        # Spark reads Parquet's untyped (all-null) columns as integers.
        return lit(None).cast(target_type)
    if isinstance(target_type, StringType) and not isinstance(source_type, AtomicType):
        return to_json(value, {"ignoreNullFields": "false"})
    both_numeric = isinstance(source_type, NumericType) and isinstance(
        target_type, NumericType
    )
    if both_numeric and isinstance(source_type, IntegralType) != isinstance(
        target_type, IntegralType
    ):
        is_lossless = (
            value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
        )
        message = format_string(
            f"%s does not fit a {target_type.simpleString()} exactly.", value
        )
        return when(is_lossless, value.cast(target_type)).otherwise(
            raise_error(message)
        )
    return value.cast(target_type)


def _get_field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct}


def _build_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])
