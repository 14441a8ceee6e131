"""Strict parsing of the JSON payloads in event records."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from auditsift.functions.columns import ColumnOrName, bind, to_column

_END_SENTINEL = 7_349_162_058_411_927
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'

# Maps the first three letters of a Spark variant type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one complete JSON value."""
    return _is_fully_parsed(_parse_with_sentinel(text)).eqNullSafe(True)


def json_extract(text: ColumnOrName, *path: str, kind: str = "variant") -> Column:
    """Extract the value at ``path`` as type ``kind``, or null if it is missing, the cast fails or the JSON is malformed."""
    json_path = ".".join(["$[0]", *path])
    return bind(
        _parse_with_sentinel(text),
        lambda parsed: when(
            _is_fully_parsed(parsed), try_variant_get(parsed, json_path, kind)
        ),
    )


def json_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants, returning null for any other input."""
    return json_extract(text, kind="map<string,variant>")


def json_scalar(text: ColumnOrName, *path: str) -> Column:
    """Extract the string, number or boolean at ``path`` as a string.

    Return null if the value is missing, JSON null, an object or an array, or if the JSON is malformed.
    Numbers keep their original formatting.
    """
    return _extract_scalar(
        to_column(text), lambda document: json_extract(document, *path)
    )


def json_member_scalar(text: ColumnOrName, key: Column) -> Column:
    """Like ``json_scalar``, but for a top-level field whose ``key`` is a column and may contain any character."""
    return _extract_scalar(
        to_column(text), lambda document: try_element_at(json_members(document), key)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return try_element_at(type_map, _variant_type(value))


def _extract_scalar(text: Column, extract_field: Callable[[Column], Column]) -> Column:
    # Quote numbers to preserve their formatting, since variant parsing would normalize 1.0 to 1.
    raw_value = extract_field(regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"'))

    def cast_to_string(value: Column) -> Column:
        type_prefix = _variant_type(value)
        return (
            when(type_prefix.isin("STR", "BOO"), value)
            .when(type_prefix.isin("BIG", "DEC", "DOU"), raw_value)
            .cast("string")
        )

    return bind(extract_field(text), cast_to_string)


def _variant_type(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    """Parse ``[text, sentinel]`` to detect content after the first value, which Spark's parser otherwise ignores."""
    return try_parse_json(concat(lit("["), to_column(text), lit(f",{_END_SENTINEL}]")))


def _is_fully_parsed(parsed: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint") == _END_SENTINEL
