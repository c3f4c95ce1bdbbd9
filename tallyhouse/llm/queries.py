"""Queries that run each corpus operator with production settings on the tables in a data folder.

The tables are ``documents``, ``benchmark``, ``embeddings`` and ``pages``, as ``<name>.parquet``.
Large outputs are replaced with digests, so results are cheap to store and compare. Queries that can
be expressed in SQL have a reference version in ``sql/<name>.sql``, and the tests compare the two.
"""

import posixpath
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.jaccard_join import find_similar_groups
from tallyhouse.llm.language import identify_languages, learn_profiles
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.personal_data import PII_DETECTORS
from tallyhouse.llm.sanitization import sanitize
from tallyhouse.llm.tasks import configure_for_corpus
from tallyhouse.llm.token_records import read_records, write_records
from tallyhouse.llm.tokens import ID_TYPE, Encoding
from tallyhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallyhouse.llm.warc_reader import read_archives
from tallyhouse.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from tallyhouse.session import new_work_folder

TOKENIZER = "byte_bpe_50k.json"

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_for_corpus(spark).read.parquet(
        posixpath.join(folder, f"{name}.parquet")
    )


def get_query_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(docs, Encoding.load(TOKENIZER, end_id=1))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95 and pick one to keep per group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.95
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of PII in each document, and of the terms that would disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitize(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        sha2(format_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids as framed records, then read them back and summarize them."""
    output_path = new_work_folder(spark)
    encoding = Encoding.load(TOKENIZER, end_id=2)
    write_records(read_corpus_table(spark, folder, "documents"), output_path, encoding)
    return read_records(spark, output_path).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages as WARC with deduplicated payloads, then read back and summarize the records."""
    output_path = new_work_folder(spark)
    write_archives(
        read_corpus_table(spark, folder, "pages"), output_path, min_revisit_bytes=0
    )

    def parse_page_id(header: str) -> Column:
        return try_element_at("headers", lit(header.lower())).cast("long")

    return read_archives(spark, output_path).select(
        parse_page_id(PAGE_ID).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id(REFERS_TO_PAGE_ID).alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with their coverage and spans."""

    def format_match(match: Column) -> Column:
        coverage = F.round(match["coverage"], 3)
        return concat_ws(":", match["license"], match["start"], match["end"], coverage)

    matches = col("license_matches")
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        array_join(transform(matches, format_match), ",").alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity of their three-word shingles."""
    return find_similar_groups(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, percent=90
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rows).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")
