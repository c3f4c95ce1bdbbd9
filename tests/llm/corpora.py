"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.tasks import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 ... !?",
    "one",
    "A\x00b ÉÀ 😀 \u00a0x\u2003y \ufeffz",
]


def make_df(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], lit("extra")))


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return words


def brute_force_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by naive minimum-label propagation."""
    labels = dict(zip(ids, ids))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
