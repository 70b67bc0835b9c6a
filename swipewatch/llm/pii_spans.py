"""SQL expressions for detecting PII in known formats and for working with text spans.

A span is a struct of `start`, `kind` and `end`. Offsets are zero-based code points, `end` is exclusive,
and `kind` is an index into `PII_KINDS`, so spans sort by start and then by kind.

The regexes use possessive quantifiers and never restart inside a run that has already failed. This does
not affect the matches, but keeps time linear and stack depth constant on very long runs of letters or digits.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from swipewatch.functions.arrays import bind, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "identifier")


class _PiiFormat(NamedTuple):
    """A PII kind with its regex (`pattern`), a cheap text prefilter (`may_hold`) and a match validator (`is_valid`)."""

    kind: str
    pattern: str
    may_hold: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


_FORMATS = (
    _PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda _: lit(True),
    ),
    _PiiFormat(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda text: text.contains("."),
        _is_valid_ipv4,
    ),
    _PiiFormat(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        lambda _: lit(True),
        lambda value: bind(_extract_digits(value), _is_valid_card_number),
    ),
    _PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


def may_contain_pii(text: Column) -> Column:
    """Check whether a text contains a digit or an at sign, which every kind of PII span requires."""
    return text.rlike("[0-9@]")


def span(start: Column, kind: str, end: Column) -> Column:
    """Build a span struct for one of the `PII_KINDS`."""
    return struct(
        start.alias("start"), lit(PII_KINDS.index(kind)).alias("kind"), end.alias("end")
    )


def kind_name(kind: Column) -> Column:
    """Map a span's kind index to its name."""
    return get(lit(list(PII_KINDS)), kind)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as `value`, `start` and `end`, with the gaps `before` and `after`."""

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(get(gaps, i)) + length(value)),
            add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                get(values, i).alias("value"),
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(gaps, i).alias("before"),
                get(gaps, i + 1).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def find_known_spans(text: Column) -> Column:
    """Return the sorted spans of email addresses, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched independently, so spans of different kinds may overlap. Invalid matches are dropped
    without retrying their substrings: IPv4 octets must be at most 255, card numbers must have 12 to 19
    digits and pass the Luhn check, and phone numbers must have 9 to 15 digits.
    """

    def find_format_spans(fmt: _PiiFormat) -> Column:
        matches = bind(
            when(fmt.may_hold(text), text).otherwise(""),
            lambda candidate: find_matches(candidate, fmt.pattern),
        )
        valid_matches = F.filter(matches, lambda match: fmt.is_valid(match["value"]))
        return transform(
            valid_matches, lambda match: span(match["start"], fmt.kind, match["end"])
        )

    return sort_array(concat(*map(find_format_spans, _FORMATS)))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` with a tag like `<EMAIL>`. Overlapping spans share the first span's tag."""

    # Slicing a string is linear in its full length. With fixed-width UTF-32, the cost depends only on the slice.
    def apply_masks(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def get_previous_end(index: Column) -> Column:
            return coalesce(get(max_ends, index - 1), lit(0))

        def render_segment(pii_span: Column, index: Column) -> Column:
            tag = concat(lit("<"), upper(kind_name(pii_span["kind"])), lit(">"))
            previous_end = get_previous_end(index)
            return when(
                pii_span["start"] >= previous_end,
                concat(slice_text(previous_end, pii_span["start"]), tag),
            )

        trailing_text = slice_text(get_previous_end(size(spans)), length(text))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    running_max_ends = prefix_scan(spans["end"], greatest)
    return bind(
        encode(text, "UTF-32"),
        lambda utf32_bytes: bind(
            running_max_ends, lambda max_ends: apply_masks(utf32_bytes, max_ends)
        ),
    )
