"""Parse raw log files into typed events and validate each record.

Reading a file directly with the declared schema would drop fields whose names differ in case, and
one malformed element would invalidate the whole file. Instead, each object in the schema is parsed
into a ``map<string,string>`` column and its fields are looked up by name. Spark parses only the
objects that a query needs.
"""

import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from auditsift.functions.columns import any_of, bind, first_match
from auditsift.functions.times import parse_instant
from auditsift.schema import EVENT_SCHEMA, ORIGIN_SCHEMA, RECORD_SCHEMA, REJECT_SCHEMA
from auditsift.sources.layout import is_log_file_key, extract_partition_columns

WHOLE_FILE = -1

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# When parsed as strings, the string "{}" and the object {} are indistinguishable. Strings starting with a
# literal or escaped bracket are therefore prefixed with a marker, which is stripped before storage. Each run
# generates a secret random marker, so no input value can contain it, even an attacker-controlled one.
_QUOTE_BEFORE_BRACKET = r'"(?=[{\[]|\\u00[57][bB])'


def decode(files: DataFrame) -> DataFrame:
    """Parse log files into one row per ``Records`` element and one row per unreadable file.

    ``files`` must have ``object_key``, ``delivered_at`` and ``body``; keys outside the log layout are
    ignored. The result has the event table columns, ``record_index``, ``is_object``, and the ``reason``
    and ``content`` of invalid files or records. Materialize it before filtering on ``reason``.
    """
    marker = f"m{secrets.token_hex(12)}"
    df = _explode_records(files, marker)
    objects = dict(
        _walk_objects("record", when(col("is_object"), col("text")), RECORD_SCHEMA)
    )
    for path, text in objects.items():
        df = df.withColumn(path, _parse_members(text)).withColumn(
            f"{path}_names", _lowercase_keys(col(path))
        )

    identity_objects = [
        text for path, text in objects.items() if path.startswith("record_userIdentity")
    ]
    reason = first_match(
        [
            (col("record_index") == WHOLE_FILE, "unreadable_file"),
            (~col("is_object"), "not_object"),
            (
                any_of(~text.startswith("{") for text in identity_objects),
                "bad_identity",
            ),
            (
                parse_instant(_get_member_at_path("record", "eventTime")).isNull(),
                "bad_time",
            ),
        ]
    )
    typed_df = df.select(
        *[_parse_field("record", field, marker) for field in RECORD_SCHEMA],
        *ORIGIN_SCHEMA.names,
        "record_index",
        "is_object",
        reason.alias("reason"),
        "text",
    )
    content = when(col("reason").isNotNull(), _strip_marker(col("text"), marker))
    return typed_df.withColumn("content", content).drop("text")


def select_all_events(decoded_df: DataFrame) -> DataFrame:
    """Return all records that are JSON objects, in the event table schema. Malformed fields are null."""
    return decoded_df.filter("is_object").select(*EVENT_SCHEMA.names)


def select_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, in the event table schema."""
    return decoded_df.filter(col("reason").isNull()).select(*EVENT_SCHEMA.names)


def select_rejects(decoded_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their source metadata, rejection reason and content."""
    return decoded_df.filter(col("reason").isNotNull()).select(*REJECT_SCHEMA.names)


def _explode_records(files: DataFrame, marker: str) -> DataFrame:
    """Explode ``Records`` into ``text`` rows; emit the whole file if it isn't one object with a ``Records`` array.

    The JSON parser ignores trailing content and returns partial results for malformed input. A sentinel
    is therefore appended after the body; the parser only reaches it if the body is well-formed.
    """
    marked_body = regexp_replace("body", _QUOTE_BEFORE_BRACKET, f'"{marker}')
    wrapped_body = concat(lit("["), marked_body, lit(f',{{"{marker}":true}}]'))
    parsed = from_json(
        wrapped_body,
        f"array<struct<Records: array<string>, {marker}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    raw_records = bind(
        parsed, lambda pair: when(get(pair, 1)[marker], get(pair, 0)["Records"])
    )

    def with_index(text: Column, index: Column) -> Column:
        return struct(index.alias("record_index"), text.alias("text"))

    indexed_records = transform(
        raw_records, lambda text, index: with_index(coalesce(text, lit("null")), index)
    )
    whole_file = array(with_index(col("body"), lit(WHOLE_FILE)))
    return (
        files.filter(is_log_file_key())
        .select(
            *extract_partition_columns(),
            col("object_key").alias("source_file"),
            "delivered_at",
            "body",
        )
        .select(*ORIGIN_SCHEMA.names, inline(coalesce(indexed_records, whole_file)))
        .withColumn(
            "is_object",
            (col("record_index") != WHOLE_FILE) & col("text").startswith("{"),
        )
    )


def _walk_objects(
    path: str, text: Column, schema: StructType
) -> Iterator[tuple[str, Column]]:
    """Yield the column name and JSON text of an object, then recurse into the nested structs in ``schema``."""
    yield path, text
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _walk_objects(
                f"{path}_{field.name}",
                _get_member_at_path(path, field.name),
                field.dataType,
            )


def _parse_members(text: Column) -> Column:
    return when(
        text.startswith("{"),
        from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS),
    )


def _lowercase_keys(members: Column) -> Column:
    return transform(map_keys(members), lambda key: lower(key))


def _get_member(members: Column, lowercase_keys: Column, name: str) -> Column:
    return get(
        map_values(members),
        (array_position(lowercase_keys, name.lower()) - 1).cast("int"),
    )


def _get_member_at_path(path: str, name: str) -> Column:
    return _get_member(col(path), col(f"{path}_names"), name)


def _parse_field(path: str, field: StructField, marker: str) -> Column:
    dtype = field.dataType
    text = _get_member_at_path(path, field.name)
    if isinstance(dtype, StructType):
        subpath = f"{path}_{field.name}"
        value = when(
            col(subpath).isNotNull(),
            struct(*[_parse_field(subpath, child, marker) for child in dtype]),
        )
    elif isinstance(dtype, ArrayType):
        items = when(
            text.startswith("["), from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        )
        value = transform(
            transform(items, _parse_members),
            lambda members: _build_flat_struct(members, dtype.elementType, marker),
        )
    else:
        value = _strip_marker(text, marker)
    return value.alias(field.name)


def _build_flat_struct(members: Column, schema: StructType, marker: str) -> Column:
    cols = [
        _strip_marker(
            _get_member(members, _lowercase_keys(members), name), marker
        ).alias(name)
        for name in schema.names
    ]
    return when(members.isNotNull(), struct(*cols))


def _strip_marker(text: Column, marker: str) -> Column:
    return replace(text, lit(marker))
