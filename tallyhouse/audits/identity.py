"""The trade name is the report's only idea of a client. These jobs show where that misleads."""

import math
import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    posexplode,
    struct,
    zeroifnull,
)

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    TRADE_NAME,
    filter_valid_snapshots,
)
from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.operators.timelines import find_state_runs, with_row_number_per_key
from tallyhouse.session import materialize

_TAX_ID = "clientAccount.taxId"


def find_shared_names(snapshots: DataFrame) -> DataFrame:
    """The names that several partnerships have used, which the report folds into one client.

    ``clash_days`` counts the days on which that hid an account.
    """
    uses = filter_valid_snapshots(
        snapshots, ("partnership_id", "client"), keep=("firm_id", _TAX_ID)
    )
    holders = uses.groupBy("client").agg(
        count_distinct("partnership_id").alias("partnerships"),
        count_distinct("firm_id").alias("firms"),
        count_distinct("taxId").alias("tax_ids"),
    )
    clashes = (
        uses.groupBy(*CLIENT_DAY_KEY)
        .agg((F.min("partnership_id") < F.max("partnership_id")).alias("clash"))
        .filter("clash")
        .groupBy("client")
        .agg(F.count("*").alias("clash_days"))
    )
    shared = holders.filter(col("partnerships") > 1)
    return shared.join(clashes, "client", "left").fillna(0, ["clash_days"])


def find_name_variants(snapshots: DataFrame) -> DataFrame:
    """The spellings of a name that differ only in case, spacing or Unicode form.

    ``preferred`` is the spelling with the most snapshots, and of those the smallest.
    """
    counts = _select_client_names(snapshots).groupBy("client").count()
    spellings = materialize(
        map_to_rows(
            counts,
            _normalize_names,
            "client string, normal_name string, snapshots long",
        )
    )
    best = F.min(struct(-col("snapshots"), "client"))["client"]
    groups = (
        spellings.groupBy("normal_name")
        .agg(best.alias("preferred"), F.count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return spellings.join(groups, "normal_name").select(*spellings.columns, "preferred")


def find_frequent_names(snapshots: DataFrame, share: float = 0.005) -> DataFrame:
    """The names, usually placeholders, that hold about ``share`` of all named rows or more.

    One pass with a frequent-items sketch; no name is shuffled. The sketch is sized so that counts
    are off by at most an eighth of ``share``. Cutting at three quarters of ``share`` therefore
    finds every name above it and none below half of it.
    """
    # The sketch errs by at most 3.5 rows for every `tracked` rows it has seen.
    tracked = math.ceil(3.5 * 8 / share)
    top = expr(f"approx_top_k(client, {math.ceil(2 / share)}, {tracked})")
    return (
        _select_client_names(snapshots)
        .agg(top.alias("top"), F.count("*").alias("total_rows"))
        .select(inline("top").alias("client", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """The names that each partnership has had, in order. A name that returns is a new version."""
    names = (
        filter_valid_snapshots(snapshots, ("partnership_id", "client"))
        .groupBy("partnership_id", "ingested_at")
        .agg(F.min("client").alias("trade_name"))
    )
    periods = find_state_runs(names, ["partnership_id"], "ingested_at", "trade_name")
    return with_row_number_per_key(
        periods, ["partnership_id"], "first_at", "version"
    ).select(
        "partnership_id",
        col("version").cast("int"),
        "trade_name",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
    )


def resolve_identity_groups(snapshots: DataFrame, max_holders: int = 10) -> DataFrame:
    """Group the partnerships of one business, through chains of shared names and tax ids.

    A value that more than ``max_holders`` partnerships have held is a placeholder and links
    nothing. Each holder of a value is linked only to its smallest holder, not to all others.
    """
    held = materialize(
        snapshots.filter(col("partnership_id").isNotNull())
        .select(
            "partnership_id",
            posexplode(array(TRADE_NAME, _TAX_ID)).alias("kind", "value"),
        )
        .distinct()
    )
    telling = held.filter(col("value") != "")
    anchors = (
        telling.groupBy("kind", "value")
        .agg(F.min("partnership_id").alias("anchor"), F.count("*").alias("holders"))
        .filter(col("holders").between(2, max_holders))
    )
    links = telling.join(anchors, ["kind", "value"]).select("partnership_id", "anchor")
    linked = find_connected_components(links).toDF("partnership_id", "group_id")
    others = linked.groupBy("group_id").count()
    return (
        held.select("partnership_id")
        .distinct()
        .join(linked, "partnership_id", "left")
        .withColumn("group_id", coalesce("group_id", "partnership_id"))
        .join(others, "group_id", "left")
        .select(
            "partnership_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
        )
    )


def _select_client_names(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(col(TRADE_NAME).alias("client")).filter(
        col("client").isNotNull()
    )


def _normalize_names(batches: Batches) -> Iterator[tuple[str, str, int]]:
    """Spark has no Unicode normalization. This sees each distinct name once."""
    for batch in batches:
        for name, count in zip(batch["client"].to_pylist(), batch["count"].to_pylist()):
            folded = unicodedata.normalize("NFC", name).lower()
            yield name, re.sub(r"[ \t\r\n]+", " ", folded).strip(" "), count
