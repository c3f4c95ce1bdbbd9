"""Validate the service's raw responses and deduplicate them into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    regexp_replace,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.functions.batches import batch_date, batch_epoch

BATCH_KEY = ("firm_id", "batch_epoch")

# Batch metadata columns copied to each record.
BATCH_COLUMNS = ("firm_id", "ingestion_ts", "response_id", "batch_epoch", "batch_date")

_RECORDS_PATH = "$[0].partnerships"

# Matches an escaped backslash or a surrogate pair (group 1), or a lone surrogate (groups 2 and 3).
_SURROGATE_ESCAPE = (
    r"(?i)(\\\\|\\ud[89ab]\w\w\\ud[c-f])|(\\)((?-i:u)d[89a-f]\p{XDigit}{2})"
)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the rejection ``reason``, which is null for accepted responses.

    Accepted responses also get their ``records``, as a variant, and their ``record_count``.
    """
    # Spark's parser stops after the first JSON value. Wrapping the body in an array with a sentinel
    # detects trailing content. The explode prevents downstream filters from parsing it again.
    sentinel = xxhash64("body")
    wrapped_body = concat(
        lit("["),
        _escape_lone_surrogates("body"),
        lit(","),
        sentinel.cast("string"),
        lit("]"),
    )
    parsed = responses.withColumn(
        "_parsed", explode(array(try_parse_json(wrapped_body)))
    )

    request_succeeded = coalesce(col("http_status") < 400, lit(False))
    is_single_value = try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    is_single_object = is_single_value & col("body").rlike(r"^\s*\{")
    # Any element type works for counting; boolean avoids copying the elements.
    array_size = F.array_size(
        try_variant_get("_parsed", _RECORDS_PATH, "array<boolean>")
    )
    record_count = coalesce(array_size, lit(0)).cast("long")
    reason = (
        when(~request_succeeded, "request_failed")
        .when(~is_single_object, "unreadable")
        .when(record_count == 0, "no_partnerships")
    )
    records = try_variant_get("_parsed", _RECORDS_PATH, "variant")
    output_columns = {
        "reason": reason,
        "record_count": record_count,
        "records": records,
    }
    return parsed.withColumns(output_columns).drop("_parsed")


def filter_accepted_responses(responses: DataFrame) -> DataFrame:
    return validate_responses(responses).filter(col("reason").isNull()).drop("reason")


def get_latest_batches(responses: DataFrame) -> DataFrame:
    """Deduplicate to one row per batch: the latest accepted response per firm and epoch second.

    Returns ``BATCH_COLUMNS``, ``records``, ``record_count`` and ``replaced``, the number of
    accepted responses that the batch supersedes.
    """
    sort_key = struct(
        col("fetched_at").alias("ingestion_ts"), "response_id", "record_count"
    )
    return (
        filter_accepted_responses(responses)
        .groupBy("firm_id", batch_epoch("fetched_at").alias("batch_epoch"))
        .agg(
            F.max(sort_key).alias("last"),
            max_by("records", sort_key).alias("records"),
            (count("*") - 1).alias("replaced"),
        )
        .select(*BATCH_KEY, "last.*", "records", "replaced")
        .withColumn("batch_date", batch_date("ingestion_ts"))
    )


def _escape_lone_surrogates(body_col: str) -> Column:
    """Keep lone surrogate escapes as literal text: JSON allows them but UTF-8 cannot encode them."""
    may_have_surrogate = col(body_col).contains(r"\ud") | col(body_col).contains(r"\uD")
    escaped = regexp_replace(body_col, _SURROGATE_ESCAPE, "$1$2$2$3")
    return when(may_have_surrogate, escaped).otherwise(col(body_col))
