"""Write a spreadsheet tab as a table of numbered string rows that can be uploaded in ranges."""

from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
)

from tallyhouse.drift import column_named
from tallyhouse.functions.text import format_cell
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.sinks.outputs import publish_table


@dataclass(frozen=True)
class SheetReceipt:
    """Summary of a sheet write. ``rows`` excludes the header."""

    target: str
    rows: int
    columns: int


def build_sheet_grid(sorted_df: DataFrame) -> DataFrame:
    """Format a sorted DataFrame as numbered rows of literal text, with a header at ``row_no`` 1."""
    header_df = sorted_df.sparkSession.range(1, 2, numPartitions=1).select(
        col("id").alias("row_no"),
        *(lit(name).alias(name) for name in sorted_df.columns),
    )
    cells = [
        format_cell(column_named(field.name), field.dataType)
        for field in sorted_df.schema
    ]
    return header_df.union(
        with_row_numbers(sorted_df, "row_no", start=2).select("row_no", *cells)
    )


def write_sheet(sorted_df: DataFrame, target: str) -> SheetReceipt:
    """Overwrite the sheet grid at ``target`` and return a receipt."""
    if not target:
        raise ValueError("The target must be named.")
    grid_df = publish_table(build_sheet_grid(sorted_df), target)
    return SheetReceipt(
        target, rows=grid_df.count() - 1, columns=len(sorted_df.columns)
    )


def build_upload_ranges(grid_df: DataFrame, rows_per_range: int = 2_000) -> DataFrame:
    """Split a grid into blocks that each fit in one spreadsheet API request.

    ``range`` is the block's address in A1 notation; ``cells_json`` holds its rows as JSON arrays.
    """
    columns = [name for name in grid_df.columns if name != "row_no"]
    row = struct("row_no", array(*map(column_named, columns)).alias("cells"))
    first_row = F.min("row_no")
    last_row = F.max("row_no")
    blocks = grid_df.groupBy(floor((col("row_no") - 1) / rows_per_range).alias("block"))
    return blocks.agg(
        format_string(
            f"A%d:{_column_letters(len(columns))}%d", first_row, last_row
        ).alias("range"),
        to_json(sort_array(collect_list(row))["cells"]).alias("cells_json"),
    )


def _column_letters(column_number: int) -> str:
    """Convert a 1-based column number to A1 notation letters: A to Z, then AA, AB and so on."""
    quotient, remainder = divmod(column_number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + ascii_uppercase[remainder]
