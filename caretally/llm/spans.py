"""Finding and replacing spans of a text with built-in functions, within its row.

Spans are in code points, from 0, with the end excluded. The work grows with the text's length, and with the number
of its spans times their logarithm.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

_MARK, _STAND_IN = "\x01", "\x02"
# What stands between two values of a list.
_LIST_SEPARATOR_PATTERN = r"(?i)\A(?:\s*+[,;/&|])?\s*+(?:(?:and|or|[-*•])\s++)?\z"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value evaluated once, even where it is used inside a function over an array."""
    return transform(array(value), lambda bound: use(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of non-negative numbers, by doubling the reach (Hillis and Steele, 1986)."""

    def doubled(partial: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            partial,
            lambda own, at: combine(own, coalesce(get(partial, at - reach), lit(0))),
        )

    return bind(
        values,
        lambda all_: aggregate(
            sequence(lit(0), _bit_length(size(all_))), all_, doubled
        ),
    )


def split_at_matches(text: Column, pattern: str) -> Column:
    """The text in pieces, of which every second is one of the pattern's leftmost non-overlapping matches."""
    marked = regexp_replace(
        replace(text, lit(_MARK), lit(_STAND_IN)), pattern, f"{_MARK}$0{_MARK}"
    )
    return split(marked, _MARK)


def extract_matches(pieces: Column) -> Column:
    """For each match among such pieces, its ``start``, ``end`` and ``value``, and the ``list_start``.

    Matches that only commas, "or" and the like part form a list, which starts where the first of them does.
    """

    def with_ends(ends: Column, places: Column) -> Column:
        def unless_listed(place: Column) -> Column:
            return when(
                (place > 1) & pieces[place - 1].rlike(_LIST_SEPARATOR_PATTERN), 0
            ).otherwise(ends[place - 1])

        def described(place: Column, list_start: Column) -> Column:
            bounds = ends[place - 1].alias("start"), ends[place].alias("end")
            return struct(
                *bounds, pieces[place].alias("value"), list_start.alias("list_start")
            )

        return zip_with(
            places, prefix_scan(transform(places, unless_listed), greatest), described
        )

    odd_places = sequence(lit(1), size(pieces) - 1, lit(2))
    lengths = transform(pieces, lambda piece: length(piece))
    return bind(prefix_scan(lengths, add), lambda ends: with_ends(ends, odd_places))


def with_context(text: Column, matches: Column, chars: int) -> Column:
    """Add to each match so many characters of the text ``before`` its list and ``after`` itself."""

    def surrounded(wide: Column, match: Column) -> Column:
        before = _utf32_substring(
            wide, greatest(match["list_start"] - chars, lit(0)), match["list_start"]
        )
        return match.withField("before", before).withField(
            "after", _utf32_substring(wide, match["end"], match["end"] + chars)
        )

    def of_all(found: Column) -> Column:
        wide = when(size(found) > 0, _encode_utf32(text))
        return bind(
            wide, lambda once: transform(found, lambda match: surrounded(once, match))
        )

    return bind(matches, of_all)


def max_preceding_ends(spans: Column) -> Column:
    """For each of the spans, sorted by start, and then for the end of the text: the furthest end before it."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def redact(text: Column, spans: Column) -> Column:
    """The text with its spans, sorted by start, replaced by their ``kind`` in brackets. Overlapping spans merge."""

    def rebuilt(wide: Column, reach: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= reach[at],
                concat(_utf32_substring(wide, reach[at], span["start"]), label),
            )

        return concat_ws(
            "",
            transform(spans, up_to),
            _utf32_substring(wide, element_at(reach, -1), length(text)),
        )

    replaced = bind(
        _encode_utf32(text),
        lambda wide: bind(max_preceding_ends(spans), lambda ends: rebuilt(wide, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def _encode_utf32(text: Column) -> Column:
    """In UTF-32 a code point's place is known without walking to it."""
    return encode(text, "UTF-32")


def _utf32_substring(wide: Column, start: Column, end: Column) -> Column:
    return decode(
        concat(lit(_BYTE_ORDER_MARK), wide.substr(4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )


def _bit_length(number: Column) -> Column:
    return length(F.bin(number))
