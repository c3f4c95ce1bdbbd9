"""Arithmetic on counter values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log1p, when


def open_work(count: Column | str) -> Column:
    """Return a count as a backlog size, treating null and negative values as 0."""
    return greatest(count, lit(0))


def log1p_count(count: Column) -> Column:
    """Return ``ln(1 + count)`` to make small and large clients comparable. Nulls are preserved."""
    return when(count.isNotNull(), log1p(open_work(count)))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns, lit(0).cast("long"))
