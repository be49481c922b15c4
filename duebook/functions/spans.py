"""Text spans: arrays of structs with zero-based `start` and `end` code point offsets.

All operations avoid O(text length * number of spans) running time.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    isnotnull,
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

from duebook.functions import ColumnLike, to_column

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(*values: Column, then: Callable[..., Column]) -> Column:
    """Evaluate each value once and pass the results to `then`, like a let binding.

    An unbound column referenced inside a lambda is recomputed or copied for every array element.
    """
    names = [f"value{i}" for i in range(len(values))]
    bindings = struct(*(value.alias(name) for value, name in zip(values, names)))
    return transform(array(bindings), lambda row: then(*(row[name] for name in names)))[
        0
    ]


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to `limit` in descending order, always including 1."""
    exponents = sequence(F.length(F.bin(limit)) - 1, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan (cumulative sum by default) in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: coalesce(combine(get(acc, i - stride), total), total)
        )

    return let(
        values, then=lambda arr: aggregate(_powers_of_two(size(arr)), arr, scan_step)
    )


def search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= `value` using binary search. Bind the array with `let` first."""

    def search(target: Column) -> Column:
        def advance(pos: Column, step: Column) -> Column:
            return pos + when(
                get(sorted_array, pos + step - 1) <= target, step
            ).otherwise(0)

        return aggregate(_powers_of_two(size(sorted_array)), lit(0), advance)

    return let(value, then=search)


def matches(
    text: Column, pattern: str, is_valid: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return the span and `value` of each leftmost regex match that passes `is_valid`.

    The pattern must not match the empty string.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        valid = F.filter(
            zip_with(values, ends, make_span), lambda span: is_valid(span["value"])
        )
        return when(exists(values, is_valid), valid).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), then=locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, keeping the other fields of each group's first span.

    `start` must be the first field.
    """

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(max_ends, i - 1) < get(sorted_spans, i)["start"], lit(True)
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i))
        ends = F.filter(max_ends, lambda _, i: has_gap_before(i + 1))
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            sorted_spans, prefix_scan(sorted_spans["end"], greatest), then=merge_groups
        )

    return let(sort_array(spans), then=merge_sorted)


def encode_utf32(text: ColumnLike) -> Column:
    """Encode the text as UTF-32, which allows constant-time indexing by code point."""
    return encode(text, "UTF-32")


def utf32_substring(encoded: ColumnLike, start: Column, length: Column) -> Column:
    """Return up to `length` code points of an `encode_utf32` value, beginning at `start`."""
    return substring(
        encoded, start * _BYTES_PER_CODE_POINT + 1, length * _BYTES_PER_CODE_POINT
    )


def replace_spans(text: ColumnLike, merged_spans: Column) -> Column:
    """Replace each span of the text with its `replacement`. Expects `merge_spans` output."""

    def splice(encoded: Column, spans: Column) -> Column:
        def get_gap_text(i: Column, end: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = concat(
                lit(_BYTE_ORDER_MARK), utf32_substring(encoded, start, end - start)
            )
            return decode(with_bom, "UTF-32")

        segments = transform(
            spans,
            lambda span, i: concat(get_gap_text(i, span["start"]), span["replacement"]),
        )
        return concat(
            array_join(segments, ""), get_gap_text(size(spans), F.length(text))
        )

    replaced = let(encode_utf32(text), merged_spans, then=splice)
    return when(size(merged_spans) > 0, replaced).otherwise(to_column(text))
