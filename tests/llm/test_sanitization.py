"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import random
import re

from pyspark.sql.functions import col

from tallyhouse.llm.personal_data import find_pii_spans
from tallyhouse.llm.sanitization import sanitize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    uses_python_workers,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 8 <= len(digits) <= 15


def brute_force(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def collect_spans(spark, texts: list) -> list[list[tuple]]:
    rows = documents(spark, texts).select(find_pii_spans(col("text"))).collect()
    return [[span[:3] for span in spans] for (spans,) in rows]


def test_pii_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ ()19é😀\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "00",
        "4111 1111-",
        "11111111",
        "+1 5",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
        "x@y.z 1.1.1.1 " * 700,
    ]
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert collect_spans(spark, texts) == expected


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    repetitive_texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + "(" * 500_000,
    ]
    assert collect_spans(spark, [*repetitive_texts, "a@b" + ".c" * 200_000]) == [
        []
    ] * 4 + [[("email", 0, 400_003)]]


def test_redacts_pii_and_identifying_terms(spark):
    def prepend_filler(text: str) -> str:
        return "and " * 60 + text

    cases = [
        ("Zorba of Quuxton: z@q.test now", " of [PERSONAL]: [EMAIL] now"),
        ("ask zorba in Quuxton at Z@q.test", "ask  in [PERSONAL] at [EMAIL]"),
        *[
            (
                "z@q.test is Zorba, Quuxton " + prepend_filler("Zorba"),
                "[EMAIL] is , [PERSONAL] " + prepend_filler(""),
            )
        ]
        * 2,
        ("Quuxton is a town", "Quuxton is a town"),
        *[
            (
                "Copies prove nothing of Xanthe 10.0.0.1",
                "Copies prove nothing of Xanthe [IP]",
            )
        ]
        * 5,
        ("😀 +34 600.100.200.1\ufeffé", "😀 [PHONE]\ufeffé"),
        ("+1 10.20.30.40 or 4111-1111-1111-1111@bank.test", "[PHONE] or [EMAIL]"),
        (
            "4111 1111 1111 1111 " + "é " * 100_000 + "b@c.d",
            "[CARD] " + "é " * 100_000 + "[EMAIL]",
        ),
        *[("ask now of, in, at, is and",) * 2] * 150,
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    docs = make_df(spark, cases, "text string, wanted string")
    sanitized_df = sanitize(
        with_conflicting_columns(docs, "spans", "holder", "found", "doc", "term")
    )
    rows = sanitized_df.collect()
    assert len(rows) == len(cases) and {row.holder for row in rows} == {"extra"}
    assert [row.sanitized_text for row in rows] == [row.wanted for row in rows]
    spans_by_text = {row.text: row.spans for row in rows}
    assert spans_by_text[cases[0][0]] == [
        ("email", 18, 26),
        ("generalized", 9, 16),
        ("removed", 0, 5),
    ]
    assert spans_by_text[None] == spans_by_text["Quuxton is a town"] == []
    assert not uses_python_workers(sanitized_df)


def test_removes_name_regardless_of_distance_from_email(spark):
    filler = "and so on " * 40
    verbs = ("see", "try", "ask")
    pii_texts = [f"Zorba {verb} {filler}z@q.test" for verb in verbs]
    clean_texts = ["see try ask and so on"] * 50
    rows = sanitize(documents(spark, pii_texts + clean_texts)).sort("doc_id").collect()
    expected = [f" {verb} {filler}[EMAIL]" for verb in verbs]
    assert [row.sanitized_text for row in rows] == expected + clean_texts


def test_removes_name_from_signature_shared_across_documents(spark):
    filler = "and so on " * 40
    verbs = ("see", "try", "ask")
    pii_texts = [f"{verb} {filler}Zorba z@q.test {filler}" for verb in verbs]
    clean_texts = ["see try ask and so on"] * 50
    rows = sanitize(documents(spark, pii_texts + clean_texts)).sort("doc_id").collect()
    expected = [f"{verb} {filler} [EMAIL] {filler}" for verb in verbs]
    assert [row.sanitized_text for row in rows] == expected + clean_texts


def test_generalizes_term_to_rarest_safe_broader_term(spark):
    pii_texts = [f"{verb} Quuxton by Blorp z@q.test" for verb in ("see", "try", "ask")]
    clean_texts = [
        "Quuxton by Blorp",
        *["Zedville"] * 20,
        *["see try ask by a place"] * 200,
    ]
    taxonomy_rows = [
        ("QUUXTON", broader)
        for broader in ("hamlet", "a town", "place", "a town", None)
    ]
    taxonomy_rows += [("zedville", "a town"), ("blorp", "brook"), (None, "place")]
    taxonomy = with_conflicting_columns(
        make_df(spark, taxonomy_rows, "term string, broader string"), "count"
    )
    sanitized_df = sanitize(
        documents(spark, pii_texts + clean_texts), taxonomy=taxonomy
    )
    # "hamlet" and "brook" each cover only one term, so they are as identifying as that term.
    expected = [
        f"{verb} a town by [PERSONAL] [EMAIL]" for verb in ("see", "try", "ask")
    ]
    assert [
        row.sanitized_text for row in sanitized_df.sort("doc_id").collect()
    ] == expected + clean_texts
    assert not uses_python_workers(sanitized_df)


def test_empty_input_produces_no_rows(spark):
    assert not sanitize(documents(spark, [])).collect()
