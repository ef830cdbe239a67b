"""Strict, typed access to the top-level fields of JSON documents.

``from_json`` alone is too permissive for stored documents: it ignores trailing content after the
first value, reformats numbers, and cannot distinguish the string ``"[1]"`` from the array ``[1]``.
These expressions handle those cases while still using Spark's parser. A body that is not exactly
one valid JSON object has no fields, and a field with a type mismatch is read as null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    regexp_substr,
    size,
    split,
    substr,
    substring_index,
    when,
)

from fleetspark.functions.basics import any_of, finite, let, named_struct
from fleetspark.functions.clock import parse_instant
from fleetspark.schemas import BODY

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
STRING_TOKEN = rf'"{_STRING_CONTENT}"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TAGGED_DECIMAL = rf'^{_DECIMAL}(?="\z)|(?<=^"){_DECIMAL}\z'
_GEOMETRY_SCHEMA = "type string, coordinates array<double>"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_END_SENTINEL = "_fleetspark_end_of_body"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Skips to the next member whose value is a string (group 2), or a number or boolean (group 3).
_NEXT_SCALAR = (
    rf'\G((?:[^":]++|{STRING_TOKEN}|:\s*+(?=[\[{{n]))*+:\s*+)'
    rf'(?:"({_STRING_CONTENT})"|({NUMBER_TOKEN}|true|false))'
)


def is_flat(body: Column) -> Column:
    """Check that the first closing brace is the last character, which rules out nested objects."""
    return get(split(body, r"\}", 2), 1) == ""


def _parse_with_sentinel(
    body: Column, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse the body as the first element of an array, followed by an end sentinel.

    Trailing content is detected because it displaces the sentinel. ``data_type`` must be able to
    hold the sentinel field.
    """
    wrapped_json = concat(
        lit('{"values":['), body, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & get(values, 1)[_END_SENTINEL].isNotNull()
        )
        return when(is_valid, postprocess(values[0]))

    return let(
        from_json(
            wrapped_json,
            f"values array<{data_type}>, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def parse_object(body: Column, schema: str) -> Column:
    """Parse the body into a struct, or null unless it is exactly one object matching the schema.

    A flat body cannot have trailing content, so it is parsed without a sentinel.
    """
    parsed_flat = let(
        from_json(
            body, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
        ),
        lambda parsed: when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )
    parsed_nested = _parse_with_sentinel(
        body,
        f"struct<{schema}, {_END_SENTINEL} string>",
        lambda parsed: parsed.dropFields(_END_SENTINEL),
    )
    return when(is_flat(body), parsed_flat).otherwise(parsed_nested)


def is_object(body: Column) -> Column:
    """Check whether the body is exactly one valid JSON object."""
    return parse_object(body, "_id string").isNotNull()


def parse_tagged_members(body: Column) -> Column:
    """Parse the body into a map of top-level keys to type-tagged values, or null if malformed.

    The type tag is a double quote, prepended to a string value or appended to the original text of
    a number or boolean. Objects and arrays start with their bracket, and JSON null becomes null.
    Use :func:`json_type` and the ``as_*`` functions to read a tagged value.
    """
    tagged_json = regexp_replace(body, _NEXT_SCALAR, r'$1"$3\\"$2"')
    return _parse_with_sentinel(
        tagged_json, "map<string, string>", lambda parsed: parsed
    )


def json_type(marked: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    first_char = marked.substr(1, 1)
    return (
        when(marked.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_string(marked: Column) -> Column:
    """Return the value of a tagged JSON string, or null for other types."""
    return when(marked.startswith('"'), substr(marked, lit(2)))


def as_text(marked: Column) -> Column:
    """Return the value of a tagged JSON string, or the original text of a number or boolean."""
    return as_string(marked).when(marked.endswith('"'), substring_index(marked, '"', 1))


def as_number(marked: Column) -> Column:
    """Cast a tagged JSON number, or a string containing only a decimal number, to double."""
    return regexp_substr(marked, lit(_TAGGED_DECIMAL)).try_cast("double")


def _as_geometry(marked: Column) -> Column:
    return let(
        parse_object(marked, _GEOMETRY_SCHEMA),
        lambda geometry: named_struct(
            type=as_string(geometry["type"]), coordinates=geometry["coordinates"]
        ),
    )


def _geometry_to_point(geometry: Column) -> Column:
    coordinates = geometry["coordinates"]
    is_point = (
        (geometry["type"] == "Point")
        & size(coordinates).isin(2, 3)
        & forall(coordinates, lambda value: finite(value).isNotNull())
    )
    return when(
        is_point, named_struct(lon=get(coordinates, 0), lat=get(coordinates, 1))
    )


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for one type of JSON field.

    Attributes:
        parsed_as: the Spark type that a well-formed value parses into.
        from_marked: converts a tagged value to that type, for documents that need fallback parsing.
        finish: converts the parsed value to the final column value.
        doubtful: a regex for ambiguous parsed strings that may have been another JSON type.
    """

    parsed_as: str
    from_marked: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda value: value
    doubtful: str | None = None


TEXT = FieldType("string", as_text, doubtful=r'^(?:[\[{"]|0\z|-?\d++\.[\dE-]++\z)')
NUMBER = FieldType("double", as_number, finite)
TIME = FieldType("string", as_string, parse_instant)
POINT = FieldType(f"struct<{_GEOMETRY_SCHEMA}>", _as_geometry, _geometry_to_point)


@cache
def _build_field_parser(
    body_name: str, fields: tuple[tuple[str, FieldType], ...]
) -> tuple[Column, dict[str, Column]]:
    """Build the generator that parses the fields and the expressions that post-process them.

    Well-formed documents need only one typed parse. The rest are type-tagged and parsed again.
    """
    body = col(body_name)
    schema = ", ".join(
        f"`{name}` {field_type.parsed_as}" for name, field_type in fields
    )

    def null_if_ambiguous(parsed: Column) -> Column:
        ambiguity_checks = (
            parsed[name].isNotNull() & parsed[name].rlike(field_type.doubtful)
            for name, field_type in fields
            if field_type.doubtful
        )
        return when(~any_of(ambiguity_checks), parsed)

    def convert_tagged_fields(marked: Column) -> Column:
        return named_struct(
            **{
                name: field_type.from_marked(marked[name])
                for name, field_type in fields
            }
        )

    parsed = coalesce(
        let(parse_object(body, schema), null_if_ambiguous),
        let(parse_tagged_members(body), convert_tagged_fields),
    )
    output_columns = {
        name: field_type.finish(col(f"`{name}`")) for name, field_type in fields
    }
    return inline(array(parsed)), output_columns


def with_json_fields(
    df: DataFrame, fields: Mapping[str, FieldType], body_name: str = BODY
) -> DataFrame:
    """Add one typed column for each named top-level field.

    The fields are produced by a single-row generator to block predicate pushdown. Otherwise,
    Catalyst would duplicate the parse expression in every filter condition on a field.
    """
    parse_expr, output_columns = _build_field_parser(body_name, tuple(fields.items()))
    return df.select("*", parse_expr).withColumns(output_columns)
