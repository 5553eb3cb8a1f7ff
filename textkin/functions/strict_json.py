"""Strict JSON parsers for stream messages and upload payloads, using only built-in expressions.

``from_json`` alone cannot validate input: it ignores trailing data and coerces numbers, arrays and
objects to strings. Every string in a payload, including keys, is therefore prefixed with a marker,
so a member is a string if and only if it starts with that marker. A sentinel object with an
unmarked key is then appended. The payload cannot forge it, so it proves the parser reached the end.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

_STRING_MARKER = "@"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = f"{_HIGH}(?!{_LOW})|{_LOW}(?<!{_HIGH}{_LOW})"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row."""
    return get(transform(array(value), func), 0)


def _mark_strings(content: Column) -> Column:
    """Prefix every JSON string with the marker; return null for invalid UTF-8.

    Unpaired surrogates cannot be encoded as UTF-8 and are replaced with U+FFFD.
    """
    text = try_validate_utf8(content.cast("string"))
    # Rewrite these two escapes as Unicode escapes so every remaining quote delimits a string.
    for escape, unicode_escape in ((r"\\", r"\u005c"), (r"\"", r"\u0022")):
        text = replace(text, lit(escape), lit(unicode_escape))

    def replace_lone_surrogates(marked_json: Column) -> Column:
        has_surrogates = marked_json.contains(r"\ud") | marked_json.contains(r"\uD")
        replaced = regexp_replace(
            marked_json, _LONE_SURROGATE, "\N{REPLACEMENT CHARACTER}"
        )
        return when(has_surrogates, replaced).otherwise(marked_json)

    return _let(
        regexp_replace(text, '"([^"]*+")', f'"{_STRING_MARKER}$1'),
        replace_lone_surrogates,
    )


def _parse_members(marked_json: Column) -> Column:
    """Return the ``key, value`` members in order; null unless given exactly one JSON object."""
    with_sentinel = concat(lit("["), marked_json, lit(',{"end":0}]'))
    return _let(
        from_json(with_sentinel, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            get(parsed, 1)["end"].isNotNull(), map_entries(get(parsed, 0))
        ),
    )


def _get_member(members: Column, key: str) -> Column:
    """Return the last member with the given key."""
    return try_element_at(
        F.filter(members, lambda member: member["key"] == _STRING_MARKER + key), lit(-1)
    )


def _get_string(members: Column, key: str) -> Column:
    value = _get_member(members, key)["value"]
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def read_message(value: Column) -> Column:
    """Parse a message into ``(is_object, doc_id, text)``. Members of the wrong type become null.

    The id may also be an integer of any length, which is returned as a string.
    """

    def build_message(members: Column) -> Column:
        raw_id = _get_member(members, "doc_id")["value"]
        doc_id = when(raw_id.rlike(r"\A-?\d+\z"), raw_id).otherwise(
            _get_string(members, "doc_id")
        )
        return struct(
            members.isNotNull().alias("is_object"),
            doc_id.alias("doc_id"),
            _get_string(members, "text").alias("text"),
        )

    return _let(_parse_members(_mark_strings(value)), build_message)


def parse_upload(payload: Column) -> Column:
    """Parse an upload payload into ``(is_batch, items)``, where each item is ``(text, filename)``.

    A payload without a ``documents`` key is treated as a single item. A batch whose ``documents``
    is not an array has no items.
    """

    def build_item(members: Column) -> Column:
        return struct(
            *(_get_string(members, key).alias(key) for key in ("text", "filename"))
        )

    def build_upload(members: Column) -> Column:
        documents = _get_member(members, "documents")
        is_array = documents["value"].startswith("[")
        raw_items = when(
            is_array,
            from_json(documents["value"], "array<string>", _STRICT_JSON_OPTIONS),
        )
        items = transform(
            raw_items.otherwise(array()),
            lambda item: _let(_parse_members(item), build_item),
        )
        return struct(
            documents.isNotNull().alias("is_batch"),
            when(documents.isNull(), array(build_item(members)))
            .otherwise(items)
            .alias("items"),
        )

    return _let(_parse_members(_mark_strings(payload)), build_upload)
