"""Column expressions that detect email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.text_spans import let, find_regex_matches


class _PiiDetector(NamedTuple):
    """The prefilter substring, regex, validator and entity normalizer for one kind of PII."""

    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn_check(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), weight_digit)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(16, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_DETECTORS = {
    "email": _PiiDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        lower,
    ),
    "ip": _PiiDetector(
        ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, lambda value: value
    ),
    "card": _PiiDetector("", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    "phone": _PiiDetector("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
}


def find_pii_spans(text: Column) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``entity`` of each valid PII match.

    Spans are ordered by kind, then start. Each kind is searched independently, so spans of
    different kinds may overlap. A match that fails validation is dropped, and its substrings are
    not retried. Null text has no spans.
    """
    return concat(
        *(
            _find_spans_of_kind(text, kind, detector)
            for kind, detector in PII_DETECTORS.items()
        )
    )


def _find_spans_of_kind(text: Column, kind: str, detector: _PiiDetector) -> Column:
    def to_span(match: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(lit(kind), detector.identity(match["value"])).alias("entity"),
        )

    valid_matches = F.filter(
        find_regex_matches(text, detector.pattern),
        lambda match: detector.is_valid(match["value"]),
    )
    return when(
        text.contains(detector.marker), transform(valid_matches, to_span)
    ).otherwise(array())
