"""Redact PII and the terms that would disclose it, using only built-in DataFrame functions.

The disclosure measure follows Sanchez and Batet, "C-sanitized: A Privacy Model for Document
Redaction and Sanitization" (2016). A protected entity ``c`` has information content
``IC(c) = -log p(c)``, and a term ``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of it. The
fraction is 1 for a term that never occurs without the entity, such as a name that always appears
next to the same address.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.personal_data import find_pii_spans
from tallyhouse.llm.tasks import Materializer, work_tables
from tallyhouse.llm.text_spans import find_regex_matches, replaced
from tallyhouse.session import materialize

GENERALIZED, REMOVED = "generalized", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Disclosure thresholds and the minimum support needed to redact a term.

    A term and an entity co-occur in every document that contains both, at any distance. They must
    co-occur in at least ``min_contexts`` distinct texts, so a rare word in a single document, or in
    exact duplicates of it, is not enough evidence.
    """

    generalize_from: float = 0.9
    remove_from: float = 1.0
    min_contexts: int = 3

    @property
    def limit(self) -> float:
        """The lowest disclosure at which a term is generalized or removed."""
        return min(self.generalize_from, self.remove_from)


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add or replace ``spans`` and ``sanitized_text``, computed from each row's full ``text``.

    ``spans`` lists the ``kind``, ``start`` and ``end`` of the PII, ordered by kind and start, then
    of the ``generalized`` terms, then of the ``removed`` terms. In ``sanitized_text``, PII is
    replaced with its kind, such as ``[EMAIL]``, and generalized terms with ``[PERSONAL]``.

    An optional ``taxonomy`` preserves more meaning. It maps each ``term`` to every ``broader`` term,
    such as a village name to "village" and "place"; rows with nulls are ignored. A generalized term
    is then replaced with the rarest broader term that is too common to disclose any of its entities.

    A disclosing term is redacted throughout each document where it co-occurs with the entity.
    Documents without PII, including null and empty ones, are unchanged and have no spans. Every
    row counts as a document in the corpus statistics; no id column is required.
    """
    docs = docs.drop("spans", "sanitized_text")
    text = make_valid_utf8(col("text").cast("string"))
    pii_spans = find_pii_spans(text)
    pii_docs = materialize(
        docs.filter(size(pii_spans) > 0).select(
            monotonically_increasing_id().alias("holder"),
            struct("*").alias("doc"),
            pii_spans.alias("found"),
        )
    )
    pii_doc_text = make_valid_utf8(col("doc.text").cast("string"))
    clean_docs = docs.filter(size(pii_spans) == 0)
    with work_tables(docs.sparkSession) as store:
        doc_features = store(_extract_entities_and_terms(pii_docs, pii_doc_text))
        corpus_terms = doc_features.select("terms").union(
            clean_docs.select(_extract_terms(text))
        )
        vocabulary = store(
            corpus_terms.select(explode("terms").alias("term")).groupBy("term").count()
        )
        disclosing_terms = materialize(
            _find_disclosing_terms(
                doc_features, vocabulary, docs.count(), taxonomy, policy, store
            )
        )

    spans = concat(
        transform("found", lambda span: span.dropFields("entity")),
        _find_term_spans(pii_doc_text),
    )
    sanitized_docs = (
        pii_docs.join(disclosing_terms, "holder", "left")
        .select("doc", "substitutes", spans.alias("spans"))
        .withColumn(
            "sanitized_text", replaced(pii_doc_text, col("spans"), _build_replacement)
        )
        .select("doc.*", "spans", "sanitized_text")
    )
    return sanitized_docs.union(clean_docs.select("*", array(), "text"))


def _extract_entities_and_terms(pii_docs: DataFrame, text: Column) -> DataFrame:
    """Extract the ``entities``, non-PII ``terms`` and text ``digest`` of each document."""
    return pii_docs.select(
        "holder",
        xxhash64(text).alias("digest"),
        array_distinct("found.entity").alias("entities"),
        _extract_terms(replaced(text, col("found"), lambda *_: lit(" "))).alias(
            "terms"
        ),
    )


def _find_disclosing_terms(
    doc_features: DataFrame,
    vocabulary: DataFrame,
    n_docs: int,
    taxonomy: DataFrame | None,
    policy: SanitizationPolicy,
    store: Materializer,
) -> DataFrame:
    """Return the ``generalized`` terms, their ``substitutes`` and ``removed`` terms per ``holder``."""
    information = log(n_docs / col("n_entity"))

    def compute_disclosure(joint_count_col: str) -> Column:
        return 1 + try_divide(log(col(joint_count_col) / col("count")), information)

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts = df.groupBy(keys).agg(
            count("*").alias(count_col), count_distinct("digest").alias("texts")
        )
        return counts.filter(col("texts") >= policy.min_contexts).drop("texts")

    mentions = doc_features.select(
        "holder", "digest", explode("entities").alias("entity")
    )
    frequent_mentions = store(
        mentions.join(
            count_with_min_support(mentions, ["entity"], "n_entity"), "entity"
        )
    )
    cooccurrences = store(
        frequent_mentions.join(doc_features.select("holder", "terms"), "holder")
        .select(*frequent_mentions.columns, explode("terms").alias("term"))
        .join(vocabulary.filter(col("count") >= policy.min_contexts), "term")
        # Prune early: most terms are too common to disclose an entity even if in all its documents.
        .filter(compute_disclosure("n_entity") >= policy.limit)
    )
    disclosing_pairs = (
        count_with_min_support(
            cooccurrences, ["entity", "n_entity", "term", "count"], "n_both"
        )
        .withColumns(
            {"information": information, "disclosure": compute_disclosure("n_both")}
        )
        .select("entity", "term", "information", "disclosure")
        .filter(col("disclosure") >= policy.limit)
    )
    if taxonomy is None:
        disclosing_pairs = disclosing_pairs.withColumn(
            "substitute", lit(None).cast("string")
        )
    else:
        broader_terms = _score_broader_terms(taxonomy, vocabulary, n_docs)
        disclosing_pairs = disclosing_pairs.join(
            _select_substitutes(disclosing_pairs, broader_terms, policy), "term", "left"
        )
    substitute_entry = when(col("substitute").isNotNull(), struct("term", "substitute"))
    removed_terms = collect_set(
        when(col("disclosure") >= policy.remove_from, col("term"))
    )
    return (
        cooccurrences.join(disclosing_pairs, ["entity", "term"])
        .groupBy("holder")
        .agg(
            array_except(collect_set("term"), removed_terms).alias(GENERALIZED),
            map_from_entries(collect_set(substitute_entry)).alias("substitutes"),
            removed_terms.alias(REMOVED),
        )
    )


def _score_broader_terms(
    taxonomy: DataFrame, vocabulary: DataFrame, n_docs: int
) -> DataFrame:
    """Add ``conveys``, an upper bound on the ``broader`` term's information content, to each pair.

    A broader term covers at least as many documents as contain it or any one of its narrower terms.
    """
    pairs = taxonomy.select(lower("term").alias("term"), "broader").dropna()
    covered_terms = pairs.union(pairs.select(lower("broader"), "broader")).distinct()
    max_information = log(n_docs / F.max("count")).alias("conveys")
    return pairs.join(
        covered_terms.join(vocabulary, "term").groupBy("broader").agg(max_information),
        "broader",
    )


def _select_substitutes(
    disclosing_pairs: DataFrame, broader_terms: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Select the most informative safe ``substitute`` for each ``term``, breaking ties by name.

    A term cannot disclose more about an entity than its own information content.
    """
    limits = disclosing_pairs.groupBy("term").agg(
        (policy.limit * F.min("information")).alias("allowed")
    )
    safe_candidates = limits.join(broader_terms, "term").filter("conveys < allowed")
    best_candidate = F.min(struct(-col("conveys"), "broader"))["broader"]
    return safe_candidates.groupBy("term").agg(best_candidate.alias("substitute"))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _find_term_spans(text: Column) -> Column:
    def find_action_spans(action: str) -> Column:
        matches = F.filter(
            find_regex_matches(text, _TERM_PATTERN),
            lambda word: array_contains(action, lower(word["value"])),
        )
        term_spans = transform(
            matches,
            lambda word: struct(
                lit(action).alias("kind"),
                word["start"].alias("start"),
                word["end"].alias("end"),
            ),
        )
        return when(size(action) > 0, term_spans).otherwise(array())

    return concat(find_action_spans(GENERALIZED), find_action_spans(REMOVED))


def _build_replacement(span: Column, value: Column) -> Column:
    substitute = try_element_at("substitutes", lower(value))
    return (
        when(span["kind"] == REMOVED, "")
        .when(span["kind"] == GENERALIZED, coalesce(substitute, lit("[PERSONAL]")))
        .otherwise(concat(lit("["), upper(span["kind"]), lit("]")))
    )
