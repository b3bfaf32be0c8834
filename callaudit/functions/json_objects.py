"""Parse JSON objects written by people and language models. The text is never executed.

Parsing uses Spark's `from_json`, which does not distinguish the string "1" from the number 1. Every
string literal is therefore first marked with a leading space, which no other JSON value starts with.

Lenient mode also accepts single-quoted strings and one trailing comma before the final brace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callaudit.functions.expressions import last_where, let

_STRING_LITERAL = r"""(")((?:[^"\\]+|\\.)*+"?)|(')((?:[^'\\]+|\\.)*+'?)"""
_TRAILING_COMMA = r",(?=\s*+\}\s*+\z)"


def parse_typed_object(text: Column | str, fields: str) -> Column:
    """Parse a strict JSON object with the given fields, or return null if it is invalid.

    Declare each field name with a leading space, and read string values with `as_string`.
    """
    return _parse_single_object(
        _mark_string_literals(text, lenient=False),
        f"struct<{fields}, end: string>",
        lenient=False,
    )


def _parse_single_object(text: Column, object_type: str, lenient: bool) -> Column:
    """Parse marked text, returning null unless it is exactly one object of the given type.

    `from_json` ignores trailing content, so the object is wrapped in an array whose next element
    must be the sentinel `{"end": {}}`. `object_type` must be able to hold that key. The input
    cannot spoof the sentinel, because all of its own keys are marked.
    """
    wrapped_json = F.concat(F.lit('{"objects":['), text, F.lit(',{"end":{}}]}'))
    options = {
        "allowSingleQuotes": str(lenient),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "corrupt",
    }

    def extract_valid_object(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull() & F.get(parsed["objects"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(parsed["objects"], 0))

    return let(
        F.from_json(
            wrapped_json, f"objects array<{object_type}>, corrupt string", options
        ),
        extract_valid_object,
    )


def parse_object_entries(text: Column | str, lenient: bool = True) -> Column:
    """Return the object's `(key, value)` entries in source order, including duplicate keys.

    Returns null unless the text is exactly one object. Read the values with the accessors below.
    """
    return _entries(
        _parse_single_object(
            _mark_string_literals(text, lenient), "map<string, string>", lenient
        ),
        lambda value: value,
    )


def parse_nested_entries(text: Column | str, key: str) -> Column:
    """Parse like lenient `parse_object_entries`, but replace each value with its `nested_value` for `key`.

    An object whose values are all objects is parsed in a single pass.
    """

    def parse_entries(marked: Column) -> Column:
        return F.coalesce(
            _entries(
                _parse_single_object(
                    marked, f"map<string, struct<` {key}`: string>>", True
                ),
                lambda value: value[f" {key}"],
            ),
            _entries(
                _parse_single_object(marked, "map<string, string>", True),
                lambda value: nested_value(value, key),
            ),
        )

    return let(_mark_string_literals(text, lenient=True), parse_entries)


def _mark_string_literals(text: Column | str, lenient: bool) -> Column:
    return F.regexp_replace(
        text,
        f"{_STRING_LITERAL}|{_TRAILING_COMMA}" if lenient else _STRING_LITERAL,
        "$1$3 $2$4",
    )


def _entries(parsed: Column, read_value: Callable[[Column], Column]) -> Column:
    return F.transform(
        F.map_entries(parsed),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            read_value(entry["value"]).alias("value"),
        ),
    )


def entry_value(entries: Column, key: str) -> Column:
    """Return the value for `key`, using the last occurrence if the key is duplicated."""
    return last_where(entries, lambda entry: entry["key"] == key)["value"]


def nested_value(value: Column, key: str) -> Column:
    """Return the field `key` of `value` if it is a JSON object, otherwise null."""
    return F.when(
        value.startswith("{"), F.from_json(value, f"` {key}` string")[f" {key}"]
    )


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return let(
        value,
        lambda marked: F.when(
            marked.startswith("["), F.from_json(marked, "array<string>")
        ),
    )


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return let(
        value, lambda marked: F.when(marked.startswith(" "), F.substr(marked, F.lit(2)))
    )


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer from a JSON number or a string of digits, or return null if it is invalid."""
    return F.regexp_extract(value, r"\A[ -]?[0-9]+\z", 0).try_cast("bigint")


def string_field(text: Column | str, key: str) -> Column:
    """Return the string value for `key` in a strict JSON object, or null if there is none."""
    return as_string(entry_value(parse_object_entries(text, lenient=False), key))
