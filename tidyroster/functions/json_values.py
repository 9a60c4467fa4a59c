"""Strict, typed access to JSON text with an unknown schema.

None of Spark's JSON readers is sufficient alone: all accept trailing content, ``parse_json``
rejects duplicate keys, and ``from_json`` cannot distinguish the string ``"1"`` from the number
``1``. Every string is therefore prefixed with a one-letter marker before calling ``from_json``.
The first character of a parsed *value* then identifies its type, and an unprefixed string appended
to the text acts as an end sentinel that cannot collide with the input.

Spark's parser also rejects valid JSON with very long numbers, keys or strings, or with very deep
nesting. Rejected input that is long enough to hit those limits falls back to a token-based parser,
which is slower but has no limits.

The value encoding is private to this module: get a value from ``parse_value`` or ``get_member``
and read it with ``kind`` or ``as_string``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "s"
_END_MARKER = "end"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The lowest of Spark's JSON parser limits, which applies to number length and nesting depth.
_PARSER_LIMIT = 1000

# Prefix for objects read by the fallback parser, which must also be used for their members.
_OVERSIZED_MARKER = "{\t"

_WHITESPACE = r"[ \t\r\n]*+"
_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null|[\[\]{}:,]"
)

# Pushdown automaton transitions. Each stack symbol is what the parser expects next: V (value),
# K (key), C (colon), A/O (start of an array/object) or a/o (rest of an array/object). The top
# symbol and the token's first character determine which symbols replace the top of the stack.
_VALUE_STARTS = {**dict.fromkeys('"-0123456789tfn', ""), "[": "A", "{": "O"}
_GRAMMAR = {
    **{f"V{char}": symbol for char, symbol in _VALUE_STARTS.items()},
    **{f"A{char}": f"{symbol}a" for char, symbol in _VALUE_STARTS.items()},
    **{"A]": "", "a,": "Va", "a]": "", "O}": "", 'O"': "CVo", "o,": "KCVo", "o}": ""},
    **{'K"': "", "C:": ""},
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _tokens_to_value(tokens: Column) -> Column:
    """Convert a well-formed token sequence to an encoded value."""
    array_json = F.concat(F.lit("["), tokens[0], F.lit("]"))
    string_value = F.from_json(
        array_json, "array<string>", {"maxStringLen": str(2**31 - 1)}
    )[0]
    non_string_value = F.regexp_replace(
        F.array_join(tokens, ""), r"\A\{", _OVERSIZED_MARKER
    )
    return F.when(tokens[0].startswith('"'), string_value).otherwise(non_string_value)


def _parse_with_tokenizer(text: Column) -> Column:
    transitions_sql = ", ".join(
        f"'{key}', '{symbols}'" for key, symbols in _GRAMMAR.items()
    )

    def apply_transition(stack: Column, token: Column) -> Column:
        key = F.concat(stack.substr(1, 1), token.substr(1, 1))
        return F.concat(
            F.expr(f"map({transitions_sql})")[key], F.substr(stack, F.lit(2))
        )

    def parse_tokens(tokens: Column) -> Column:
        return F.when(
            F.aggregate(tokens, F.lit("V"), apply_transition) == "",
            _tokens_to_value(tokens),
        )

    is_tokenizable = text.rlike(rf"\A(?:{_WHITESPACE}(?:{_TOKEN}))*+{_WHITESPACE}\z")
    return F.when(is_tokenizable, _let(_tokenize(text), parse_tokens))


def _parse_members_from_tokens(tokens: Column) -> Column:
    def scan_token(acc: Column, pos: Column) -> Column:
        token = F.element_at(tokens, pos)
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        ends_member = (acc["depth"] == 1) & token.isin(",", "}") & (pos > 2)
        boundaries = F.when(ends_member, F.array_append(acc["cuts"], pos)).otherwise(
            acc["cuts"]
        )
        return F.struct(depth.alias("depth"), boundaries.alias("cuts"))

    def parse_entry(start: Column, end: Column) -> Column:
        key = _let(F.slice(tokens, start + 1, 1), _tokens_to_value)
        value = _let(F.slice(tokens, start + 3, end - start - 3), _tokens_to_value)
        return F.struct(key.alias("key"), value.alias("value"))

    def parse_entries(boundaries: Column) -> Column:
        count = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, count), F.slice(boundaries, 2, count), parse_entry
        )

    initial_state = F.expr("struct(1 AS depth, CAST(array(1) AS array<int>) AS cuts)")
    return _let(
        F.aggregate(F.sequence(F.lit(2), F.size(tokens)), initial_state, scan_token)[
            "cuts"
        ],
        parse_entries,
    )


def parse_value(text: Column | str) -> Column:
    """Parse JSON text, returning null unless it contains exactly one RFC 8259 value."""
    prefixed = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), prefixed, F.lit(f',"{_END_MARKER}"]'))

    def extract_value(items: Column) -> Column:
        parsed = F.when(
            F.get(items, 1) == _END_MARKER, F.coalesce(items[0], F.lit("null"))
        )
        return parsed.when(
            F.length(text) >= _PARSER_LIMIT, _let(prefixed, _parse_with_tokenizer)
        )

    return _let(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), extract_value
    )


def kind(value: Column) -> Column:
    """Return the JSON type name: object, array, string, boolean, null or number."""
    return (
        F.when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .when(value.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def is_missing_or_null(value: Column) -> Column:
    """Return true for a missing member or a JSON ``null``."""
    return value.isNull() | (value == "null")


def parse_members(value: Column) -> Column:
    """Return an object's members for use with ``get_member``, or null for any other type."""

    def parse_entries(text: Column) -> Column:
        parsed = F.map_entries(
            F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)
        )
        fallback = F.when(
            text.startswith(_OVERSIZED_MARKER),
            _let(_tokenize(text), _parse_members_from_tokens),
        )
        return fallback.when(text.startswith("{"), parsed)

    return F.transform(
        _let(value, parse_entries),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            F.coalesce(entry["value"], F.lit("null")).alias("value"),
        ),
    )


def get_member(object_members: Column | str, key: str) -> Column:
    """Return the value of the last occurrence of ``key``, or null if it is missing."""
    matches = F.filter(object_members, lambda entry: entry["key"] == key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(entries)), entry["key"]
        )

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(entries)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def extract_typed_paths(value: Column) -> Column:
    """Return the distinct ``(json_path, json_type)`` pairs of an object's members at every depth.

    Nested objects are traversed, but arrays are not. The traversal is breadth-first within each
    row, so the table is scanned once regardless of nesting depth.
    """

    def make_node(path: Column, node_value: Column) -> Column:
        return F.struct(path.alias("path"), node_value.alias("value"))

    def get_children(parent: Column) -> Column:
        return F.transform(
            _let(parse_members(parent["value"]), _deduplicate_keys),
            lambda entry: make_node(
                F.concat_ws(".", parent["path"], entry["key"]), entry["value"]
            ),
        )

    def to_typed_path(child: Column) -> Column:
        return F.struct(
            child["path"].alias("json_path"), kind(child["value"]).alias("json_type")
        )

    def make_state(nodes: Column, paths: Column) -> Column:
        objects = F.filter(nodes, lambda child: child["value"].startswith("{"))
        return F.struct(objects.alias("objects"), paths.alias("found"))

    def visit_next_level(acc: Column, _: Column) -> Column:
        next_state = _let(
            F.flatten(F.transform(acc["objects"], get_children)),
            lambda nodes: make_state(
                nodes, F.concat(acc["found"], F.transform(nodes, to_typed_path))
            ),
        )
        return F.when(F.size(acc["objects"]) > 0, next_state).otherwise(acc)

    root = F.array(make_node(F.lit(None).cast("string"), value))
    empty_paths = F.array().cast("array<struct<json_path: string, json_type: string>>")
    iterations = F.array_repeat(F.lit(0), F.regexp_count(value, F.lit(r"\{")))
    final_state = F.aggregate(
        iterations, make_state(root, empty_paths), visit_next_level
    )
    return F.array_distinct(final_state["found"])
