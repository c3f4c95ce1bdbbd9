"""Prepare a corpus for training: languages, near duplicates, benchmarks, personal data, packing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input schema. ``run`` materializes every stage to shared storage as Parquet, so losing
an executor recomputes only part of one stage. ``run_pipeline`` writes the stages to fixed paths, so
an interrupted job can resume after its last completed stage.
"""

import json
from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    inline,
    isnull,
    least,
    length,
    median,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import find_similar_groups
from tallyhouse.llm.language import UNDETERMINED, predict_language, learn_profiles
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.queries import TOKENIZER, read_corpus_table
from tallyhouse.llm.sanitization import sanitize
from tallyhouse.llm.tasks import configure_for_corpus, work_tables
from tallyhouse.llm.tokens import Encoding
from tallyhouse.session import materialize, scratch_space, start_session
from tallyhouse.storage import Storage

# A labelled text is clean if it scores at least this fraction of its language's median score.
_CLEAN_SCORE_QUANTILE = 0.5
# A text matches a language if it scores at least this fraction of its lowest clean score.
_SCORE_THRESHOLD_FACTOR = 0.8

_INPUT_FINGERPRINT_NAME = "_input"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that match one of the corpus's labelled languages.

    Each language's score threshold is learned from its labelled texts. Texts that are null or
    contain no letters are dropped. A null ``lang`` alone does not exclude a document, and an
    unlabelled corpus keeps every text that contains a letter.
    """
    configure_for_corpus(spark)
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(col("text"), profiles)
    digest = sha2(docs["text"].cast("string"), 256)
    with work_tables(spark) as store:
        predictions = docs.select(
            digest.alias("digest"), "lang", prediction.alias("found")
        )
        scores = store(
            predictions.select("digest", col("lang").cast("string"), "found.*")
        )
        is_unknown = (col("lang_pred") == UNDETERMINED) | (col("score") < col("least"))
        with_thresholds = scores.join(
            broadcast(_compute_score_thresholds(scores)), "lang_pred", "left"
        )
        rejected = materialize(
            with_thresholds.filter(is_unknown).select("digest").distinct()
        )
    return docs.filter("text IS NOT NULL").join(
        rejected, digest == rejected["digest"], "left_anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity on five-word shingles.

    Texts without words match nothing and are kept. Rows that share an id are deduplicated to one
    row. Rows with a null id are not clustered and are deduplicated by exact text.
    """
    configure_for_corpus(spark)
    clusters = find_similar_groups(docs, shingle_words=5, percent=80)
    duplicate_ids = (
        clusters.filter("doc_id != component_id").select("doc_id").distinct()
    )
    retained_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    dedup_key = "doc_id", when(isnull("doc_id"), sha2("text", 256))
    row_number = F.row_number().over(
        Window.partitionBy(*dedup_key).orderBy(xxhash64("text"))
    )
    ranked = retained_docs.select(_pack_row(docs), row_number.alias("place"))
    return ranked.filter("place = 1").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word n-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(
        docs.select(_pack_row(docs), "text"), benchmark, window=10
    )
    return contamination.filter("n_hit = 0").select("row.*")


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data and update ``n_chars`` for the affected texts. No rows are dropped."""
    configure_for_corpus(spark)
    sanitized_text = col("sanitized_text")
    sanitized_row = col("row").withField("text", sanitized_text)
    if length_type := dict(docs.dtypes).get("n_chars"):
        sanitized_row = sanitized_row.withField(
            "n_chars", length(sanitized_text).cast(length_type)
        )
    row = when(size("spans") > 0, sanitized_row).otherwise(col("row"))
    return sanitize(docs.select(_pack_row(docs), "text")).select(inline(array(row)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, treating null texts as empty.

    Returns one row per piece with its position and 16-bit ``ids``, ready for
    ``packing.assemble_sequences``.
    """
    configure_for_corpus(spark)
    return pack_pieces(
        tokenize_into_pieces(docs, Encoding.load(TOKENIZER, end_id=1), id_bytes=2)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, target: str) -> dict[str, int]:
    """Write each stage's output to ``<target>/<stage>`` and return the row count per stage.

    A stage's directory appears only once it is fully written, and existing stages are skipped.
    Raises ``ValueError`` if ``target`` contains stages not built from the same input files.
    """
    storage = Storage(spark, target)
    fingerprint = _compute_input_fingerprint(spark, sf_dir)
    if not any(map(storage.exists, [_INPUT_FINGERPRINT_NAME, *dict(STAGES)])):
        storage.create_text(_INPUT_FINGERPRINT_NAME, fingerprint)
    if (
        not storage.exists(_INPUT_FINGERPRINT_NAME)
        or storage.read_text(_INPUT_FINGERPRINT_NAME) != fingerprint
    ):
        raise ValueError(f"{target} was made from other input; choose a new folder.")
    docs = read_corpus_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        if not storage.exists(name):
            staging_dir = storage.reserve("_draft")
            try:
                with scratch_space(spark):
                    stage(spark, docs, sf_dir).write.parquet(
                        f"{storage.root}/{staging_dir}"
                    )
                storage.move(staging_dir, name)
            finally:
                storage.discard(staging_dir)
        docs = spark.read.parquet(f"{storage.root}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="folder for the stages; name it again to resume a run"
    )
    args = parser.parse_args()
    print(
        json.dumps(
            run_pipeline(start_session("corpus pipeline"), args.data, args.target)
        )
    )


def _compute_score_thresholds(scores: DataFrame) -> DataFrame:
    """Return the minimum accepted score (``least``) for each ``lang_pred``.

    Low-quality texts are labelled too, so clean texts are selected with a median-based cutoff. The
    threshold is capped at that cutoff, since a language with few texts can overfit its profile.
    """
    labelled = scores.filter("lang IS NOT NULL AND score > 0")
    clean_cutoff = (_CLEAN_SCORE_QUANTILE * median(F.round("score", 3))).alias(
        "clean_from"
    )
    with_cutoffs = labelled.join(
        broadcast(labelled.groupBy("lang").agg(clean_cutoff)), "lang"
    )
    threshold = F.min(
        least(_SCORE_THRESHOLD_FACTOR * col("score"), "clean_from")
    ).alias("least")
    return (
        with_cutoffs.filter("score >= clean_from")
        .groupBy(col("lang").alias("lang_pred"))
        .agg(threshold)
    )


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the path, size and modification time of every input file that has rows."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    files = (
        docs.select(metadata_columns)
        .union(benchmark.select(metadata_columns))
        .distinct()
    )
    return str(files.agg(bit_xor(xxhash64(*files.columns))).first()[0])


def _pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct so that columns added by an operator cannot overwrite them."""
    return struct(docs["*"]).alias("row")


if __name__ == "__main__":
    main()
