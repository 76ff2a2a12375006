"""Column expressions for finding and replacing text spans. Offsets are in code points, with exclusive ends.

Spark's string functions return matches without their offsets, and `substring` scans from the start of the
string. These helpers run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE, _WIDE_BYTES = "UTF-32", 4
# The decoder strips one leading byte order mark, so prepend one to every substring.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

SubstringFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers, doubling the stride at each step."""

    def apply_scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
            numbers,
            apply_scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping match of `pattern`.

    The pattern must never produce an empty match.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call `body` with a `(start, end)` function that slices `text` in time proportional to the slice length."""

    def apply_body(encoded_text: Column) -> Column:
        def get_substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                encoded_text,
                start * _WIDE_BYTES + 1,
                F.greatest(end - start, F.lit(0)) * _WIDE_BYTES,
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), _WIDE)

        return body(get_substring)

    return let(F.encode(text, _WIDE), apply_body)


def with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call `body` with `spans`, which must be sorted by start, and the running maximum of their ends.

    Entry `i` is the maximum end of the spans before span `i`. An extra final entry covers all spans.
    """

    def apply_body(sorted_spans: Column) -> Column:
        return let(
            F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0),
            lambda max_ends: body(sorted_spans, max_ends),
        )

    return let(spans, apply_body)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans must be sorted by start and may overlap."""

    def apply_replacements(
        sorted_spans: Column, max_ends: Column, get_substring: SubstringFn
    ) -> Column:
        parts = F.transform(
            sorted_spans,
            lambda span, i: F.concat(
                get_substring(max_ends[i], span["start"]), span["replacement"]
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            get_substring(max_ends[F.size(sorted_spans)], F.length(text)),
        )

    return with_running_max_end(
        spans,
        lambda sorted_spans, max_ends: with_substring_fn(
            text,
            lambda get_substring: apply_replacements(
                sorted_spans, max_ends, get_substring
            ),
        ),
    )
