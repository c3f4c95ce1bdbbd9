"""Column expressions that find and replace text spans in time linear in the text length.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 256

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` or its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_slices(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    ``substring`` rescans UTF-8 from the start on every call; UTF-32 allows random access.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(BOM_UTF32_BE), slice_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: body(lambda *bounds: slice_utf32(utf32, *bounds)),
    )


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match."""

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return transform(
                matches,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                ),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return when(
            size(matches) > 0, let(_prefix_scan(offset_deltas, add), build_spans)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replaced(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span, span_text)``.

    A span fully covered by other spans gets no replacement of its own.
    """

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, slice_text: Slicer
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            new_text = replacement(span, slice_text(span["start"], span["end"]))
            segment = concat(slice_text(max_ends[i], span["start"]), new_text)
            return when(span["end"] > max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = _prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: with_slices(
                text,
                lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text),
            ),
        )

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(sort_array(keyed_spans)["span"], replace_sorted_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array of 0 followed by the running result of ``combine`` after each value.

    Appending copies the array, so values are scanned in blocks and the result grows once per block.
    """

    def scan_step(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan(bound_values: Column) -> Column:
        def scan_block(acc: Column, start: Column) -> Column:
            block_results = aggregate(
                F.slice(bound_values, start, _SCAN_BLOCK),
                F.slice(acc, -1, 1),
                scan_step,
            )
            return concat(acc, F.slice(block_results, 2, _SCAN_BLOCK))

        block_starts = sequence(
            lit(1), greatest(size(bound_values), lit(1)), lit(_SCAN_BLOCK)
        )
        return aggregate(block_starts, array(lit(0)), scan_block)

    return let(values, scan)
