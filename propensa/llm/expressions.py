"""Column expressions for text and spans. A span is a struct with ``start`` and ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_SCAN_CHUNK_SIZE = 256


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text_col).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its loops reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading 0.

    Appending copies the array, so long arrays are scanned in chunks.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + x))

    def scan(values: Column) -> Column:
        def append_chunk(chunks: Column, chunk_start: Column) -> Column:
            carry = F.slice(F.element_at(chunks, -1), -1, 1)
            chunk = F.aggregate(
                F.slice(values, chunk_start, _SCAN_CHUNK_SIZE), carry, append_sum
            )
            return F.concat(chunks, F.array(F.slice(chunk, 2, _SCAN_CHUNK_SIZE)))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.aggregate(
            chunk_starts, F.array(F.array(F.lit(0))), append_chunk, F.flatten
        )

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    """Build a half-open span from two zero-based positions."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(F.transform(spans, lambda s: s["end"] - s["start"]))


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort the spans in ascending order and merge those that overlap."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start >= F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1), end) >= end
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = let(
        spans,
        lambda all_spans: span(
            F.sort_array(all_spans["start"]), F.sort_array(all_spans["end"])
        ),
    )
    return let(sorted_bounds, merge_bounds)


def replace_byte_spans(data: Column, spans: Column, replacement: bytes = b"") -> Column:
    """Replace each span of binary ``data``. The spans must be sorted and disjoint."""

    def replace_spans(inputs: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), inputs["spans"]["end"])
        ends = F.concat(inputs["spans"]["start"], F.array(F.length(inputs["data"])))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: inputs["data"].substr(start + 1, end - start),
        )
        # array_join only accepts strings; casting to string and back preserves every byte.
        joined = F.call_function("array_join", gaps.cast("array<string>"), separator)
        return joined.cast("binary")

    separator = F.lit(replacement).cast("string")
    return let(F.struct(data.alias("data"), spans.alias("spans")), replace_spans)


def replace_text_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of code points in ``text``. The spans must be sorted and disjoint."""
    # UTF-32 is fixed-width, so positions map to byte offsets without scanning. Decoding strips one
    # leading byte order mark, so prepend one to preserve any that the text starts with.
    byte_spans = F.transform(
        spans, lambda s: span(4 * s["start"] + 4, 4 * s["end"] + 4)
    )
    utf32_text = F.encode(F.concat(F.lit("\N{BYTE ORDER MARK}"), text), "UTF-32")
    replaced = replace_byte_spans(
        utf32_text, byte_spans, replacement.encode("utf-32-be")
    )
    return F.when(F.size(spans) > 0, F.decode(replaced, "UTF-32")).otherwise(text)
