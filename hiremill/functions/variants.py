"""JSON string helpers and typed accessors for parsed VARIANT values."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    ifnull,
    is_variant_null,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_MARKER = f"m{uuid.uuid4().hex[:16]}"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Maps ``schema_of_variant`` type prefixes to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "VO": "null",
    "BO": "boolean",
    "AR": "array",
    "OB": "object",
}


def to_json_line(record: Column) -> Column:
    """Serialise a struct to one JSON line, keeping null fields and leaving non-ASCII unescaped."""
    return to_json(
        record, {"ignoreNullFields": "false", "timestampNTZFormat": _TIMESTAMP_FORMAT}
    )


def quote_numbers(text: Column | str) -> Column:
    """Quote each number in valid JSON text so that parsing preserves its original formatting."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def split_json_array(text: Column) -> Column:
    """Return each element as a JSON string, or null unless ``text`` is exactly one JSON array.

    Numbers are parsed as marker-prefixed strings to preserve their formatting. A sentinel array
    is appended to detect trailing content, since the parser ignores anything after a value.
    """
    marked_json = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    wrapped_json = concat(lit("["), marked_json, lit(f',["{_NUMBER_MARKER}"]]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def serialize_element(element: Column) -> Column:
        return regexp_replace(
            ifnull(to_json(element), lit("null")), f'"{_NUMBER_MARKER}(.*?)"', "$1"
        )

    def extract_elements(arrays: Column) -> Column:
        has_sentinel = get(get(arrays, 1), 0).try_cast("string") == _NUMBER_MARKER
        return when(has_sentinel, transform(arrays[0], serialize_element))

    return transform(
        array(from_json(wrapped_json, "array<array<variant>>", strict_options)),
        extract_elements,
    )[0]


def may_be_respelled(value: Column) -> Column:
    """Check whether the value is a number that parsing may reformat, such as 7.50, 1e3 or -0."""
    return schema_of_variant(value).startswith("D") | (value.try_cast("string") == "0")


def is_present(value: Column) -> Column:
    """Check whether the field exists and is not JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Cast a scalar VARIANT to a string, returning null for objects and arrays."""
    return when(~schema_of_variant(value).contains("<"), value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean, returning null for any other value, such as ``"true"`` or 1."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_names = create_map(
        *(lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    type_prefix = substring(schema_of_variant(value), 1, 2)
    return coalesce(try_element_at(type_names, type_prefix), lit("number"))
