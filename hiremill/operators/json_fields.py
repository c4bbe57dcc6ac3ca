"""Extract typed columns from a column of JSON objects.

Every row is parsed once, with a schema of only the requested fields. This fast path is unreliable
for some rows: it fails on a type mismatch, returns nested objects as strings, and reformats numbers
such as 7.50 or 1e3. Only those rows fall back to a second parse as a VARIANT, which is exact but
several times slower to read from.

Duplicate keys in an object are supported only in a session with ``session.REQUIRED_SETTINGS``.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from hiremill.functions.variants import as_boolean, as_text, is_present, quote_numbers

# Spark's parsers ignore anything after the first JSON value. To detect trailing content, the input
# is wrapped in an array with this sentinel, which is at index 1 only if there is exactly one value.
_SENTINEL = f"s{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_FAST_PARSE_EXPR = f"get(_quick.{_SENTINEL}, 0)"
_FAST_PARSE_IS_VALID = (
    f"_quick.broken IS NULL AND {_FAST_PARSE_EXPR} IS NOT NULL"
    f" AND get(_quick.{_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL"
)


@dataclass(frozen=True)
class FieldDecoder:
    """Decodes a field from a ``quick_type`` with ``quickly``, or from a VARIANT with ``exactly``.

    ``exactly`` receives the value and a copy with numbers quoted to preserve their formatting. It
    is used if the field fails to parse as ``quick_type``, or the row's JSON matches ``unless``.
    """

    name: str
    quick_type: str | None
    exactly: Callable[[Column, Column], Column]
    quickly: Callable[[Column], Column] = lambda value: value
    unless: str | None = None


# A string unchanged, a number or boolean as its original text, and null for anything else.
TEXT = FieldDecoder("text", "string", lambda value, quoted: as_text(quoted))
# JSON true or false, and null for anything else.
BOOLEAN = FieldDecoder("flag", "boolean", lambda value, quoted: as_boolean(value))
# Whether a field is present and non-null, even if undecodable. Another decoder must also read it.
PRESENT = FieldDecoder(
    "given", None, lambda value, quoted: is_present(value), isnotnull
)


class JsonAccessor:
    """Accesses a row's JSON fields by paths like ``area.name`` or ``locations[0].city``.

    A missing path returns null.
    """

    def __init__(self) -> None:
        self.paths: dict[FieldDecoder, list[str]] = defaultdict(list)
        self.list_paths: list[str] = []

    def read(self, decoder: FieldDecoder, path: str) -> Column:
        """Return the decoded field at ``path``."""
        return expr(f"_{decoder.name}[{_place(self.paths[decoder], path)}]")

    def texts(self, path: str) -> Column:
        """Decode the array elements at a path like ``tags[*]`` or ``tags[*].name`` as ``TEXT``."""
        return col(f"_list_{_place(self.list_paths, path)}")


JsonField = Callable[[JsonAccessor], Column]


class JsonReader:
    """Adds ``fields``, and ``is_object``: whether ``column`` holds exactly one valid JSON object.

    A reader holds no data and can be reused across batch and streaming DataFrames.
    """

    def __init__(self, column: str, fields: Mapping[str, JsonField]) -> None:
        accessor = JsonAccessor()
        self._fields = {name: build(accessor) for name, build in fields.items()}
        self._fields["is_object"] = col("_is_object")
        leaf_types = {
            _SENTINEL: "int",
            **dict.fromkeys(accessor.list_paths, TEXT.quick_type),
        }
        for decoder, paths in accessor.paths.items():
            if decoder.quick_type:
                leaf_types |= dict.fromkeys(paths, decoder.quick_type)
        self._quick = _parse_fast(column, _build_schema(leaf_types))
        needs_fallback = _needs_exact_parse(
            [*accessor.paths.get(TEXT, ()), *accessor.list_paths]
        )
        for pattern in filter(None, (decoder.unless for decoder in accessor.paths)):
            needs_fallback |= col(column).rlike(pattern)
        self._exact = when(needs_fallback, _parse_exact(column))
        self._members = _build_field_columns(accessor)

    def __call__(self, rows: DataFrame) -> DataFrame:
        # The final single-row generator blocks predicate pushdown. A filter pushed below the parse
        # would reparse the JSON for every field it references.
        fields = f"inline(array(struct({', '.join(self._fields)})))"
        return (
            rows.withColumn("_quick", self._quick)
            .withColumn("_exact", self._exact)
            .withColumns(self._members)
            .withColumns(self._fields)
            .selectExpr(
                *(f"`{name}`" for name in rows.columns if name not in self._fields),
                fields,
            )
        )


def with_top_level_fields(rows: DataFrame, column: str) -> DataFrame:
    """Add ``members``: each top-level ``key`` and VARIANT ``value``; null if there is no object."""
    keys = map_keys(expr(_FAST_PARSE_EXPR))
    entries = map_entries(expr(_FAST_PARSE_EXPR))
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    fields = (
        when(~expr(_FAST_PARSE_IS_VALID), None)
        .when(size(array_distinct(keys)) < size(keys), last_entry_per_key)
        .otherwise(entries)
    )
    parsed = rows.withColumn("_quick", _parse_fast(column, "map<string, variant>"))
    return parsed.select(*rows.columns, explode(array(fields)).alias("members"))


def _parse_fast(column: str, schema: str) -> Column:
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), column, lit(f',{{"{_SENTINEL}":1}}]}}'))
    return from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, broken string", _STRICT_JSON_OPTIONS
    )


def _needs_exact_parse(text_paths: list[str]) -> Column:
    """Check whether the fast parse failed, or a text field may be an object, array or float."""
    lines = concat_ws("\n", lit(""), *map(_get_fast_field, text_paths), lit(""))
    needs_fallback = ~expr(_FAST_PARSE_IS_VALID) | (
        lines.contains(".") & lines.rlike(r"\n-?\d+\.\d")
    )
    for marker in ("\n{", "\n[", "\n0\n", 'Infinity"'):
        needs_fallback |= lines.contains(marker)
    return needs_fallback


def _parse_exact(column: str) -> Column:
    """Parse to a VARIANT ``[object, sentinel, object with quoted numbers]``, or null if invalid."""
    wrapped = concat(
        lit("["), column, lit(f',"{_SENTINEL}",'), quote_numbers(column), lit("]")
    )
    parsed = when(col(column).rlike(r"\A\s*\{"), try_parse_json(wrapped))
    valid = F.filter(
        array(parsed), lambda x: try_variant_get(x, "$[1]", "string") == _SENTINEL
    )
    return get(valid, 0)


def _build_field_columns(accessor: JsonAccessor) -> dict[str, Column]:
    is_exact = isnotnull("_exact")
    is_fast_valid = expr(_FAST_PARSE_IS_VALID)

    def select_result(exact: Column, fast: Column) -> Column:
        return when(is_exact, exact).when(is_fast_valid, fast)

    def decode_fields(decoder: FieldDecoder, paths: list[str]) -> Column:
        def decode_exact(path: Column) -> Column:
            json_paths = (concat(lit(f"$[{index}]."), path) for index in (0, 2))
            return decoder.exactly(
                *(variant_get("_exact", p, "variant") for p in json_paths)
            )

        return select_result(
            transform(lit(paths), decode_exact),
            array(*(decoder.quickly(_get_fast_field(path)) for path in paths)),
        )

    def decode_array(path: str) -> Column:
        array_path, _, subpath = path.partition("[*]")
        elements = try_variant_get("_exact", f"$[2].{array_path}", "array<variant>")
        texts = transform(
            elements, lambda x: as_text(variant_get(x, f"${subpath}", "variant"))
        )
        return select_result(texts, _get_fast_field(path))

    return {
        "_is_object": is_exact | is_fast_valid,
        **{
            f"_{decoder.name}": decode_fields(decoder, paths)
            for decoder, paths in accessor.paths.items()
        },
        **{
            f"_list_{index}": decode_array(path)
            for index, path in enumerate(accessor.list_paths)
        },
    }


def _split_path(path: str) -> list[str]:
    return re.findall(r"\[[0-9*]+\]|[^.\[]+", path)


def _get_fast_field(path: str) -> Column:
    field_expr = _FAST_PARSE_EXPR
    for segment in _split_path(path):
        if not segment.startswith("["):
            field_expr = f"{field_expr}.`{segment}`"
        elif segment != "[*]":
            field_expr = f"get({field_expr}, {segment[1:-1]})"
    return expr(field_expr)


def _build_schema(leaf_types: Mapping[str, str]) -> str:
    """Build the minimal Spark DDL type string with the given leaf type at each path."""
    if "" in leaf_types:
        if len(leaf_types) > 1:
            raise ValueError("a member can't be read both whole and in parts")
        return leaf_types[""]
    children = defaultdict(dict)
    for path, leaf_type in leaf_types.items():
        segment, *rest = _split_path(path)
        children["[]" if segment.startswith("[") else segment][
            ".".join(rest)
        ] = leaf_type
    if "[]" in children:
        return f"array<{_build_schema(children['[]'])}>"
    return f"struct<{', '.join(f'`{name}`: {_build_schema(child)}' for name, child in children.items())}>"


def _place(paths: list[str], path: str) -> int:
    if path not in paths:
        paths.append(path)
    return paths.index(path)
