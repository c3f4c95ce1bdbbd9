"""Classify URLs by host and path rules, using only built-in DataFrame functions.

Each URL is expanded into host-suffix/path-prefix expressions. These are joined to the rules on a
short SHA-256 prefix, and matches are confirmed by comparing the full digests. The rules are a
regular DataFrame and can be any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

ALLOW, BLOCK = "allow", "block"
MAX_RULE_PATH = 4096

_PREFIX_BYTES = 4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path", "salt"]
# Salt the join key to avoid skew, since a single URL may account for many rows.
_NUM_SALTS = 1024


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    follows it up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``; rules with a null are ignored. A rule
    matches its host and all subdomains when its path is a prefix of the URL's. The longest match
    takes precedence, with ties going to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. ``id_column`` is only used for salting and may
    contain nulls or duplicates.
    """
    rules_df = rules_df.select(
        _lower_ascii(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages_df.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        pmod(xxhash64(id_column), lit(_NUM_SALTS)).alias("salt"),
    )
    best_matches_df = (
        _hash_url_expressions(parsed_df.select(_URL_KEY), rules_df)
        .join(_group_rules_by_prefix(rules_df), "prefix")
        .select(*_URL_KEY, "digest", inline("candidates"))
        .filter("digest = rule_digest")
        .groupBy(_URL_KEY)
        .agg(F.max("precedence").alias("winner"))
    )
    return parsed_df.join(best_matches_df, _URL_KEY, "left").select(
        "page.*",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_url_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the digest and hash prefix of each URL expression that could match a rule.

    Expansion is limited to the rules' path lengths and maximum host label count.
    """
    labels = split("host", r"\.")
    rule_stats = rules_df.groupBy(F.length("path")).agg(F.max(size(labels)))
    rule_stats = rule_stats.limit(MAX_RULE_PATH + 2).collect()
    if any(length > MAX_RULE_PATH for length, _ in rule_stats):
        raise ValueError(
            f"The path of a rule has more than {MAX_RULE_PATH} characters."
        )
    path_lengths = lit(sorted(length for length, _ in rule_stats) or [0])
    max_labels = least(
        size(labels), lit(max((count for _, count in rule_stats), default=1))
    )

    suffixes = transform(
        sequence(lit(1), max_labels), lambda n: array_join(F.slice(labels, -n, n), ".")
    )
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))
    expanded_df = urls_df.withColumn("suffix", explode(suffixes)).withColumn(
        "cut", explode(prefix_lengths)
    )
    digest = _digest(col("suffix"), left(col("path"), col("cut")))
    digests_df = expanded_df.select(*_URL_KEY, digest.alias("digest"))
    return digests_df.withColumn("prefix", _prefix("digest"))


def _group_rules_by_prefix(rules_df: DataFrame) -> DataFrame:
    """Deduplicate the rules and collect them into a short candidate list per hash prefix."""
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules_df.groupBy(_digest(col("host"), col("path")).alias("rule_digest"))
        .agg(F.max(precedence).alias("precedence"))
        .groupBy(_prefix("rule_digest").alias("prefix"))
        .agg(collect_list(struct("rule_digest", "precedence")).alias("candidates"))
    )


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path, delimited by ``#`` because neither URL component can contain it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _prefix(digest_column: str) -> Column:
    return substring(digest_column, 1, _PREFIX_BYTES)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
