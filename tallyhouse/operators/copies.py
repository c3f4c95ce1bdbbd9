"""Separate unique rows from potential duplicates without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallyhouse.drift import column_named
from tallyhouse.session import materialize

# Cap the bitmap at this many 64-bit words regardless of table size, so it can be broadcast.
_WORDS = 1 << 20


def split_duplicate_candidates(
    rows: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those guaranteed unique on ``key_cols`` and duplicate candidates.

    Only hashes are shuffled. Each repeated hash sets a bit in a bitmap, so a row whose bit is unset
    is unique. A collision only adds a false positive to the candidates.
    """
    dtypes = dict(rows.dtypes)
    # Spark cannot hash maps. Skipping them is safe, as duplicates match on any subset of the key.
    hashable_cols = (
        column_named(name) for name in key_cols if "map<" not in dtypes[name]
    )
    hashed = rows.withColumn("_hash", xxhash64(lit(0), *hashable_cols))
    word_index = pmod(shiftright("_hash", 6), lit(_WORDS))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined = hashed.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_unique = zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    columns = [column_named(name) for name in rows.columns]
    return joined.filter(is_unique).select(columns), joined.filter(~is_unique).select(
        columns
    )
