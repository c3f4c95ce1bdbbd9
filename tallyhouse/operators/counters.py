"""Reshape counters.

Each snapshot has ``counters``, an array of (source, count) entries in which a source may be missing
or repeated. Its *value* for a source is the maximum count with exactly that source. Jobs store
these in a single ``values`` array, ordered by a list of sources. The array is an eighth of the size
of the entries, and is expanded into columns or exploded into rows only after the shuffles.

Per-source expressions are built as SQL strings, which need one JVM call where Column objects would
need a thousand.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    inline_outer,
    posexplode_outer,
    sort_array,
)

from tallyhouse import drift, schemas


def normalize_counters(snapshots: DataFrame) -> Column:
    """Cast ``counters`` to an array of (source, count), whatever its field types and order."""
    stored_type = (
        snapshots.schema["counters"].dataType
        if "counters" in snapshots.columns
        else None
    )
    return drift.cast_by_name(col("counters"), stored_type, schemas.COUNTERS).alias(
        "counters"
    )


def unnest_counters(snapshots: DataFrame) -> DataFrame:
    """Explode ``counters`` into (``source``, ``count``) rows, or one null row if it has none."""
    return snapshots.select("*", inline_outer("counters")).drop("counters")


def pivot_counters(
    entries: DataFrame, group_cols: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """Aggregate unnested entries into one ``values`` array per group."""
    max_exprs = (
        f"max(IF(source = {_to_sql_literal(source)}, count, NULL))"
        for source in sources
    )
    return entries.groupBy(*group_cols).agg(
        _build_typed_array(max_exprs, "bigint").alias("values")
    )


def with_values(
    snapshots: DataFrame,
    sources: Sequence[str],
    counters: str = "counters",
    name: str = "values",
) -> DataFrame:
    """Replace each row's counters with an array of their values, without a shuffle."""
    # After a descending sort, a source's first entry has its maximum count. array_position
    # returns 0 for a missing source, which selects the prepended null.
    ranked = snapshots.withColumn(counters, sort_array(counters, asc=False)).selectExpr(
        "*",
        f"{counters}.source AS _sources",
        f"array_prepend({counters}.count, NULL) AS _counts",
    )
    lookups = (
        f"_counts[array_position(_sources, {_to_sql_literal(source)})]"
        for source in sources
    )
    values = _build_typed_array(lookups, "bigint").alias(name)
    return ranked.select(*_splice_columns(counters, [values], snapshots.columns))


def with_backlog(snapshots: DataFrame, queues: Sequence[str]) -> DataFrame:
    """Replace ``counters`` with ``backlog``, the total open work across ``queues``."""
    return (
        with_values(snapshots, queues)
        .withColumn("backlog", sum_backlog(queues))
        .drop("values")
    )


def sum_backlog(queues: Sequence[str], values_col: str = "values") -> Column:
    """Sum the values of ``queues``, treating missing and negative values as 0."""
    terms = (f"greatest({values_col}[{index}], 0)" for index in range(len(queues)))
    return expr(" + ".join(terms) or "0L")


def pack_values(columns: Sequence[Column]) -> Column:
    """Pack one count column per source into the ``values`` array."""
    return F.array(*columns).cast("array<bigint>").alias("values")


def value_columns(sources: Sequence[str]) -> list[Column]:
    """Return the elements of ``values`` as one column per source."""
    return [expr(f"values[{index}]") for index in range(len(sources))]


def source_names(sources: Sequence[str]) -> Column:
    """Return the source names as an array aligned with ``values``."""
    return _build_typed_array(map(_to_sql_literal, sources), "string")


def spread_values(
    rows: DataFrame, names: Sequence[str], null_to_zero: bool = False
) -> DataFrame:
    """Replace ``values`` with one column per source."""
    template = "coalesce(values[{}], 0)" if null_to_zero else "values[{}]"
    value_exprs = [template.format(index) for index in range(len(names))]
    wide = rows.selectExpr(*_splice_columns("values", value_exprs, rows.columns))
    return wide.toDF(*_splice_columns("values", names, rows.columns))


def stack_values(
    rows: DataFrame,
    sources: Sequence[str],
    *aligned_cols: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Explode ``values`` into (``source``, ``value``) rows, dropping nulls unless ``keep_nulls``.

    ``aligned_cols`` names other arrays ordered by ``sources``; each is replaced with its element
    for the row's source. Unlike ``unpivot``, this preserves the partitioning of ``rows``.
    """
    stacked = rows.select("*", posexplode_outer("values").alias("_index", "value"))
    stacked = stacked.filter(col("_index" if keep_nulls else "value").isNotNull())
    arrays = {
        "source": source_names(sources),
        **{name: col(name) for name in aligned_cols},
    }
    elements = {name: get(array, "_index") for name, array in arrays.items()}
    return stacked.withColumns(elements).drop("values", "_index")


def _to_sql_literal(value: str) -> str:
    """Build a SQL string literal. Sources can come from the data, so use hex to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def _build_typed_array(elements: Iterable[str], element_type: str) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS array<{element_type}>)")


def _splice_columns(
    name: str, replacements: Sequence[Column | str], columns: list[str]
) -> list[Column | str]:
    position = columns.index(name)
    return [*columns[:position], *replacements, *columns[position + 1 :]]
