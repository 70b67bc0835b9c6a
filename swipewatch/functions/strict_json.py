"""Strict JSON reading with built-in functions.

On its own `from_json` is too forgiving to validate with: it ignores text after the first value and
reads 7 and "7" alike. The variant parser keeps types but refuses repeated member names. Two
rewrites of the text close these gaps without leaving the JVM:

* every string gets a tag as its first character, so a value read as text still shows its type;
* the text is followed by an untagged seal, which is reached only if the text was exactly one value.

A *value* below is such a piece of text: a tagged string, the JSON text of any other value, or SQL
null for JSON null and for a missing member.

Senders write nearly all messages in one layout. `Decoder` cuts those apart with a single regular
expression, several times faster, and parses only the rest.
"""

from collections.abc import Callable, Iterable, Mapping
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    json_object_keys,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from swipewatch.functions.arrays import bind, prefix_scan

# Printable ASCII that JSON writes without escapes, and a non-empty string of it with its content as group.
_PLAIN_CHAR = r"[ !#-\[\]-~]"
PLAIN_STRING = f'"({_PLAIN_CHAR}++)"'

_TAG = "_"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_ANY_TOKEN = _STRING_TOKEN + r"|[\[\]{}]|[\w.+-]++"
_BRACKET_OR_TEXT_TOKEN = _STRING_TOKEN + r'|[\[\]{}]|[^"\[\]{}]++'
# No option lifts the parser's limits on the length of a name and on the depth of a value that it hands
# back. Neither is below this. Nothing is read from below the elements of a member.
_PARSER_LIMIT = 1000
_READ_DEPTH = 2
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_LONG_NAME = rf'(?s)\G((?:[^"]++|{_STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_PARSER_LIMIT}}}+")*+)({_STRING})'
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_END_SENTINEL = '{"end":""}'
_NO_LIMIT = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


class JsonDecoder:
    """Turns the JSON text in a column into the fields of a struct.

    Args:
        text: The JSON text.
        layout: The known members in their usual order, each with the pattern of its usual values. A
            pattern has one group, which is never empty.
        from_usual: Gives the struct from those groups, for an object that begins in that layout and
            goes on with nothing but simple unknown members.
        from_parsed: Gives the struct from the result of `parse_object`, for any other text.
    """

    def __init__(
        self,
        text: Column,
        layout: Mapping[str, str],
        from_usual: Callable[[dict[str, Column]], Column],
        from_parsed: Callable[[Column], Column],
    ) -> None:
        known = ", ?".join(f'"{name}": ?{value}' for name, value in layout.items())
        unknown = f'(?:, ?"(?!(?:{"|".join(layout)})"){_PLAIN_CHAR}*+": ?{_simple_value_pattern(2)})*+'
        lines = "\n".join(f"${number}" for number in range(1, len(layout) + 1))
        self._groups = split(
            regexp_replace(text, rf"(?s)\A(?:\{{{known}{unknown}\}}\z|.*)", lines), "\n"
        )
        groups = col("_groups")
        usual = from_usual({name: groups[index] for index, name in enumerate(layout)})
        self._struct = when(groups[0] != "", usual).otherwise(
            bind(parse_object(text, layout), from_parsed)
        )

    def add_fields(self, rows: DataFrame) -> DataFrame:
        """`rows` with the struct's fields as further columns."""
        return with_struct_fields(
            rows.withColumn("_groups", self._groups), self._struct
        ).drop("_groups")


def _simple_value_pattern(depth: int) -> str:
    """The pattern of JSON values that are plainly written and nested no deeper than `depth`."""
    scalar = rf'"{_PLAIN_CHAR}*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+|true|false|null'
    if depth == 0:
        return f"(?>{scalar})"
    item = _simple_value_pattern(depth - 1)
    pair = f'"{_PLAIN_CHAR}*+": ?{item}'
    return rf"(?>{scalar}|\[(?:{item}(?:, ?{item})*+)?+\]|\{{(?:{pair}(?:, ?{pair})*+)?+\}})"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly struct so that it is computed once per row.

    Catalyst copies a plain column's expression into every filter it pushes down, which would parse
    the text again for each member tested. It pushes nothing through a generator.
    """
    return rows.withColumn("_struct", struct).select(
        *rows.columns, inline(array("_struct"))
    )


def make_struct(fields: Mapping[str, Column]) -> Column:
    """A struct of named columns."""
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _parse_single_value(
    text: Column, ddl: str, is_seal: Callable[[Column], Column]
) -> Column:
    """A one-element array of `ddl` if `text` is exactly one such JSON value in UTF-8, else null."""
    return _parse_framed_value(
        bind(try_validate_utf8(text), _fit_parser_limits), ddl, is_seal
    )


def _fit_parser_limits(text: Column) -> Column:
    """A text with the same verdict and known members, but without the two things that the parser refuses.

    An over-long member name, which no schema knows, becomes the value of an extra member. A text that
    may be nested too deeply to be handed back is first checked by letting the parser skip it, which works
    at any depth, and then has its inner containers emptied.
    """

    def flattened(short_named: Column) -> Column:
        wrapped = concat(lit('{"skipped":'), short_named, lit("}"))
        is_sound = _parse_framed_value(
            wrapped, "struct<`end`: string>", lambda last: last["end"].isNotNull()
        ).isNotNull()
        emptied = bind(
            regexp_extract_all(short_named, lit(_BRACKET_OR_TEXT_TOKEN), 0),
            _truncate_nesting,
        )
        may_be_deep = regexp_count(short_named, lit(r"[\[{]")) >= _PARSER_LIMIT
        return when(may_be_deep, when(is_sound, emptied)).otherwise(short_named)

    rewritten = bind(regexp_replace(text, _UP_TO_LONG_NAME, '$1"":$2,""'), flattened)
    return when(octet_length(text) >= _PARSER_LIMIT, rewritten).otherwise(text)


def _truncate_nesting(tokens: Column) -> Column:
    def outer(depths: Column) -> Column:
        return F.filter(
            tokens,
            lambda _, at: least(get(depths, at - 1), get(depths, at)) <= _READ_DEPTH,
        )

    return array_join(
        bind(prefix_scan(transform(tokens, _depth_delta), add), outer), ""
    )


def _depth_delta(token: Column) -> Column:
    return when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)


def _parse_framed_value(
    text: Column, ddl: str, is_seal: Callable[[Column], Column]
) -> Column:
    tagged = regexp_replace(text, _STRING_TOKEN, f'"{_TAG}$1')
    framed = concat(lit('{"items":['), tagged, lit(f",{_END_SENTINEL}]}}"))

    def unframe(frame: Column) -> Column:
        items = frame["items"]
        intact = frame["corrupt"].isNull() & (size(items) == 2) & is_seal(get(items, 1))
        return when(intact, F.slice(items, 1, 1))

    return bind(
        from_json(framed, f"items array<{ddl}>, corrupt string", _PARSER_OPTIONS),
        unframe,
    )


def is_json(text: Column) -> Column:
    """Whether `text` is exactly one JSON value of any type."""
    return _parse_single_value(
        text, "string", lambda last: last == _END_SENTINEL
    ).isNotNull()


def parse_object(text: Column, names: Iterable[str]) -> Column:
    """The named top-level members, for `member` to read; null unless `text` is one JSON object.

    Of repeated names the last counts.
    """
    fields = "".join(f"`{_TAG}{name}`: string, " for name in names)
    ddl = f"struct<{fields}`end`: string>"
    return _parse_single_value(text, ddl, lambda last: last["end"].isNotNull())[0]


def get_member(parsed: Column, name: str) -> Column:
    """The value of one member of a `parse_object` result."""
    return parsed[_TAG + name]


def member_names(text: Column) -> Column:
    """The top-level member names of a JSON object, those with the value null included."""
    # The built-in function gives up on very deep nesting and very long numbers.
    return coalesce(json_object_keys(text), member_types(text)["name"])


def member_types(text: Column) -> Column:
    """The (name, json_type) of each distinct top-level member of a well-formed JSON object.

    This counts brackets, since `from_json` cannot hand back a value that is nested very deeply.
    """

    def follow(state: Column, token: Column) -> Column:
        depth, outer = state["depth"], state["outer"]
        kept = when(depth == 1, array_append(outer, token)).otherwise(outer)
        return make_struct({"depth": depth + _depth_delta(token), "outer": kept})

    def describe(state: Column) -> Column:
        # Backwards, so that the last of repeated names is found first: "}", value, name, value, name.
        tokens = reverse(state["outer"])
        quoted = array_join(
            F.filter(tokens, lambda _, index: (index > 0) & (index % 2 == 0)), ","
        )
        names = from_json(
            concat(lit("["), quoted, lit("]")), "array<string>", _PARSER_OPTIONS
        )
        return bind(
            names,
            lambda found: transform(
                array_distinct(found), lambda name: entry(tokens, found, name)
            ),
        )

    def entry(tokens: Column, names: Column, name: Column) -> Column:
        initial = substring(tokens[2 * array_position(names, name) - 1], 1, 1)
        kinds = (
            when(initial == letter, kind)
            for letter, kind in _TYPE_BY_FIRST_CHAR.items()
        )
        return make_struct({"name": name, "json_type": coalesce(*kinds, lit("number"))})

    start = make_struct({"depth": lit(0), "outer": array().cast("array<string>")})
    return aggregate(
        regexp_extract_all(text, lit(_ANY_TOKEN), 0), start, follow, describe
    )


def as_string(value: Column) -> Column:
    """The unescaped string, or null for any other type."""
    return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))


def as_number(value: Column) -> Column:
    """The number as a double, or null for any other type."""
    # The parser hands back a number beyond the range of a double as "Infinity", in quotes.
    return btrim(value, lit('"')).try_cast("double")


def as_integer(value: Column) -> Column:
    """The value of a 64-bit integer literal, or null for anything else, 7.0 included."""
    return when(value.rlike(r"\A-?\d+\z"), value.try_cast("long"))


def as_string_list(value: Column) -> Column:
    """The elements of an array that holds only strings, or null for anything else."""
    items = transform(
        from_json(when(value.startswith("["), value), "array<string>", _PARSER_OPTIONS),
        as_string,
    )
    return bind(items, lambda strings: when(forall(strings, isnotnull), strings))
