"""Strict JSON parsing for feeds that may contain malformed data.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content, and coerces any value to a
string. These functions require the entire input to be a single JSON object and each field to match its
declared type. Typical documents are parsed once; only ambiguous ones are parsed again.
"""

from __future__ import annotations

import math
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstrata.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Randomized so that a payload cannot forge the sentinel and close the wrapper object early.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
# Matches the output of ``from_json`` when it coerces a non-string value to a string.
_RENDERED_VALUE = r'\A(?:[{\["]|(?:true|false|-?[0-9][-+.0-9eE]*)\z)'
# Matches a string literal, including the preceding colon if it is an object value.
_STRING_LITERAL = r'(?:(:)[ \t\r\n]*+)?"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Spark rejects documents containing a number longer than 1000 digits. This limit is enough for a double.
_MAX_DIGITS = 330
_EXCESS_DIGITS = rf'("[^"\\]*+(?:\\.[^"\\]*+)*+"?)|([0-9]{{{_MAX_DIGITS}}})[0-9]++'
_ANY_STRING_VALUE = r':[ \t\r\n]*+"'
_STRING_TAG = ":"
_TAGGED_DECIMAL = r"\A:-?[0-9]+(\.[0-9]+)?\z"
_NODE_MAP_TYPE = "map<string, string>"


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse ``text`` inside a wrapper object whose final sentinel key is used to detect trailing content."""

    def parse(document: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"documents":['), document, F.lit(f'],"{_SENTINEL_KEY}":true}}')
        )
        return F.from_json(
            wrapped,
            f"documents array<{schema}>, {_SENTINEL_KEY} boolean, flaw string",
            _STRICT_JSON_OPTIONS,
        )

    def retry_with_truncated_numbers(result: Column) -> Column:
        should_retry = result["flaw"].isNotNull() & text.rlike(
            f"[0-9]{{{_MAX_DIGITS + 1}}}"
        )
        return F.when(should_retry, parse(_truncate_long_numbers(text))).otherwise(
            result
        )

    return let(parse(text), retry_with_truncated_numbers)


def _truncate_long_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _EXCESS_DIGITS, "$1$2")


def _extract_single_document(result: Column) -> Column:
    return F.when(
        result[_SENTINEL_KEY] & (F.size(result["documents"]) == 1),
        F.get(result["documents"], 0),
    )


def _parse_strict(text: Column, schema: str) -> Column:
    return let(
        _parse_with_sentinel(text, schema),
        lambda result: F.when(
            result["flaw"].isNull(), _extract_single_document(result)
        ),
    )


def may_contain(text: Column, word: str) -> Column:
    """Check for a plain ``word`` or a Unicode escape that could encode it. Use as a cheap filter before parsing."""
    return text.contains(word) | text.contains("\\u")


def is_json_object(text: Column) -> Column:
    """Check whether the entire input is a single valid JSON object. Returns false for null."""
    return _parse_strict(text, "struct<>").isNotNull()


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` (``name: type, ...``) into a struct, or return null if the input is not a JSON object.

    Missing or mistyped fields become null without affecting others. Read ``string`` fields with :func:`string_at`.
    """

    def extract_if_valid(result: Column) -> Column:
        return F.when(
            result["flaw"].isNull() | is_json_object(text),
            _extract_single_document(result),
        )

    return let(_parse_with_sentinel(text, f"struct<{fields}>"), extract_if_valid)


def string_at(text: Column, parsed: Column, *path: str) -> Column:
    """Return the field at ``path`` in ``parsed``, or null if it is not a JSON string in the source ``text``."""
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>", reversed(path), "variant"
    )
    value = parsed
    variant = F.from_json(_truncate_long_numbers(text), schema)
    for name in path:
        value, variant = value[name], variant[name]
    return F.when(
        ~value.rlike(_RENDERED_VALUE) | (F.schema_of_variant(variant) == "STRING"),
        value,
    )


def read_records(text: Column, fields: str) -> Column:
    """Parse a JSON object of objects into a map of structs with ``fields``, or return null on any type mismatch.

    This is much cheaper than :func:`read_members`, which can be used as a fallback.
    """
    return let(_parse_strict(text, f"map<string, struct<{fields}>>"), _deduplicate_keys)


def read_members(text: Column) -> Column:
    """Parse a JSON object with unknown keys two levels deep, or return null for any other input.

    In the result, ``objects`` maps each key to its nested members. For a non-object value it holds null, and
    the value is in ``others``. Duplicate keys keep their last value. Values are *nodes* for the functions
    below: JSON text in which strings are tagged instead of quoted, to distinguish ``"1"`` from ``1``.
    """

    def build_result(objects: Column, others: Column) -> Column:
        deduplicated = F.transform_values(
            objects, lambda _, fields: _deduplicate_keys(fields)
        )
        return F.when(
            objects.isNotNull(),
            F.struct(deduplicated.alias("objects"), others.alias("others")),
        )

    def build_from_objects(objects: Column) -> Column:
        return let(
            _deduplicate_keys(objects),
            lambda unique: build_result(unique, F.lit(None).cast(_NODE_MAP_TYPE)),
        )

    def build_from_mixed_values(nodes: Column) -> Column:
        objects = F.transform_values(
            nodes,
            lambda _, node: F.when(
                node.startswith("{"), F.from_json(node, _NODE_MAP_TYPE)
            ),
        )
        return let(
            _deduplicate_keys(objects),
            lambda unique: build_result(unique, _deduplicate_keys(nodes)),
        )

    def parse_tagged(tagged: Column) -> Column:
        fast_path = let(
            _parse_strict(tagged, f"map<string, {_NODE_MAP_TYPE}>"), build_from_objects
        )
        return F.coalesce(
            fast_path,
            let(_parse_strict(tagged, _NODE_MAP_TYPE), build_from_mixed_values),
        )

    tagged_text = F.regexp_replace(text, _STRING_LITERAL, '$1"$1$2"')
    return let(
        F.when(text.rlike(_ANY_STRING_VALUE), tagged_text).otherwise(text), parse_tagged
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep the last value per key. ``from_json`` preserves duplicate keys, and a lookup would return the first."""
    keys = F.map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, members).otherwise(
        F.map_from_entries(F.filter(F.map_entries(members), is_last_occurrence))
    )


def node_type(node: Column) -> Column:
    """Return the node's type: object, array, string, boolean, null, integer (no fraction or exponent) or float."""
    return (
        F.when(node.isNull(), "null")
        .when(node.startswith(_STRING_TAG), "string")
        .when(node.startswith("{"), "object")
        .when(node.startswith("["), "array")
        .when(node.isin("true", "false"), "boolean")
        .when(~node.contains(".") & node.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )


def _extract_numeric_text(node: Column) -> Column:
    return F.when(~node.startswith(_STRING_TAG), node).when(
        node.rlike(_TAGGED_DECIMAL), F.substr(node, F.lit(2))
    )


def finite(number: Column) -> Column:
    """Replace non-finite values, such as double overflows, with null because JSON cannot represent them."""
    return F.when(F.abs(number) < math.inf, number)


def node_number(node: Column) -> Column:
    """Cast a JSON number or plain decimal string to a finite double. Returns null for anything else."""
    return let(_extract_numeric_text(node).try_cast("double"), finite)


def node_whole_number(node: Column) -> Column:
    """Like :func:`node_number`, but cast to bigint, truncating the fractional part."""
    numeric_text = _extract_numeric_text(node)
    integer_part = F.substring_index(numeric_text, ".", 1).try_cast("bigint")
    return F.when(
        numeric_text.contains("E"), numeric_text.try_cast("double").try_cast("bigint")
    ).otherwise(integer_part)
