"""Text-level JSON operations: formatting, comparison, and the type wrappers used in export files.

Documents are edited as text and never rebuilt from a schema, which preserves undeclared fields,
nested fields and high-precision numbers. Unless stated otherwise, the input must be valid JSON.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    json_object_keys,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    schema_of_variant,
    substr,
    to_json,
    transform,
    try_add,
    try_parse_json,
    variant_get,
    when,
)

from fleetspark.functions.basics import let, named_struct
from fleetspark.functions.json_fields import (
    NUMBER_TOKEN,
    STRING_TOKEN,
    is_flat,
    is_object,
)

# Export files encode IDs as {"$oid": "..."} and dates as {"$date": "..."}.
ID_WRAPPER = "$oid"
DATE_WRAPPER = "$date"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def serialize(value: Column) -> Column:
    """Serialize a struct, map or array to compact JSON.

    Nulls are preserved, and timestamps are written in UTC with millisecond precision.
    """
    return to_json(value, _WRITE_OPTIONS)


def json_object(**fields: Column | str) -> Column:
    """Build a JSON object from the given fields, in order."""
    return serialize(named_struct(**fields))


def json_array(*items: Column) -> Column:
    """Build a JSON array from the given values."""
    return serialize(array(*items))


def field_count(body: Column) -> Column:
    """Count the top-level fields, including those set to JSON null."""
    return array_size(json_object_keys(body))


def compact(body: Column) -> Column:
    """Minify the document by removing whitespace outside string literals."""
    return regexp_replace(body, rf'((?:{STRING_TOKEN}|[^"\s]++)*+)\s*+', "$1")


def to_single_line(body: Column) -> Column:
    """Remove line breaks, which occur only between tokens in valid JSON."""
    return replace(replace(body, lit("\n")), lit("\r"))


def mask_scalar_values(text: Column) -> Column:
    """Replace numeric and plain string field values with ``0`` and ``""``.

    Keys and types are preserved, as are the syntax errors in malformed input. Documents with the
    same structure usually produce the same masked text.
    """
    key_suffix = r'"(?<=\w"):'
    numbers_masked = regexp_replace(
        text, rf"{key_suffix}{NUMBER_TOKEN}(?=[,}}])", '":0'
    )
    return regexp_replace(numbers_masked, rf'{key_suffix}"[^"\\\x00-\x1f]++"', '":""')


def _extract_tokens(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def pretty(body: Column, indent: int = 2) -> Column:
    """Pretty-print the document with one field per line, indented by nesting depth."""
    key_pattern = rf"{STRING_TOKEN}:"
    tokens = _extract_tokens(
        compact(body),
        rf'{key_pattern}|\{{\}}?|\}}|(?:{STRING_TOKEN}(?!:)|[^"{{}}]++)++',
    )

    def indented_newline(depth: Column) -> Column:
        return rpad(lit("\n"), depth * indent + 1, " ")

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token == "{", 1).when(token == "}", -1).otherwise(0)
        formatted_token = (
            when(token == "}", concat(indented_newline(depth), token))
            .when(token.endswith(":"), concat(indented_newline(depth), token, lit(" ")))
            .otherwise(token)
        )
        return named_struct(depth=depth, text=concat(acc["text"], formatted_token))

    return aggregate(tokens, named_struct(depth=lit(0), text=lit("")), append_token)[
        "text"
    ]


def _normalize_number(token: Column) -> Column:
    """Convert a number token to canonical form: sign, significant digits and base-10 exponent."""
    mantissa = regexp_extract(token, r"[\d.]+", 0)
    exponent = coalesce(regexp_extract(token, "[eE](.+)", 1).try_cast("bigint"), lit(0))
    scale = length(regexp_extract(mantissa, r"\.(.+)", 1))
    digits = ltrim(replace(mantissa, lit(".")), lit("0"))
    significand = rtrim(digits, lit("0"))
    power = try_add(exponent, length(digits) - length(significand) - scale)
    normalized = concat(regexp_extract(token, "^-?", 0), significand, lit("e"), power)
    return when(significand == "", "0").otherwise(normalized)


def canonicalize(body: Column) -> Column:
    """Return canonical JSON that keeps the field names and is identical for equivalent documents.

    Scalars become tagged strings, so numbers compare exactly at any precision. A round trip through
    VARIANT then sorts the keys and normalizes whitespace and escapes.
    """
    tokens = _extract_tokens(
        body, rf'{STRING_TOKEN}(?:\s*+:)?|{NUMBER_TOKEN}|[^"\d-]++'
    )

    def tag_scalar(token: Column) -> Column:
        return (
            when(token.endswith('"'), concat(lit('"s'), substr(token, lit(2))))
            .when(
                token.rlike(r"^[\d-]"),
                concat(lit('"n'), _normalize_number(token), lit('"')),
            )
            .otherwise(token)
        )

    return to_json(try_parse_json(array_join(transform(tokens, tag_scalar), "")))


def json_equals(left: Column, right: Column) -> Column:
    """Compare two JSON bodies by value. Malformed bodies match only if their text is identical."""
    return (
        when(left == right, True)
        .when(
            is_object(left) & is_object(right),
            canonicalize(left) == canonicalize(right),
        )
        .eqNullSafe(True)
    )


def _name_pattern(*names: str) -> str:
    """Build a regex matching any of the field names and its colon, allowing Unicode escapes."""
    alternatives = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf'"(?<!\\")(?:{"|".join(alternatives)})"\s*+:\s*+'


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _replace_top_level(body: Column, replacements: Mapping[str, str]) -> Column:
    """Apply regex replacements only at the top level of the JSON object."""
    target_pattern = "|".join(replacements)
    passthrough_pattern = (
        rf'(?:(?!{target_pattern})(?:{STRING_TOKEN}|[^"{{}}\[\]]++))++'
    )

    def update_depth(depth: Column, token: Column) -> Column:
        return depth + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)

    def rewrite_tokens(tokens: Column) -> Column:
        def replace_token(token: Column, position: Column) -> Column:
            depth = aggregate(F.slice(tokens, 1, position), lit(0), update_depth)
            is_top_level_match = token.rlike(f"^(?:{target_pattern})") & (depth == 1)
            return when(
                is_top_level_match, _replace_all(token, replacements)
            ).otherwise(token)

        return array_join(transform(tokens, replace_token), "")

    return let(
        _extract_tokens(body, f"{target_pattern}|{passthrough_pattern}|."),
        rewrite_tokens,
    )


def wrap_fields(body: Column, wrappers: Mapping[str, str]) -> Column:
    """Wrap each named top-level string field in its type wrapper."""
    replacements = {
        f"({_name_pattern(name)})({STRING_TOKEN})": f'$1{{"{re.escape(wrapper)}":$2}}'
        for name, wrapper in wrappers.items()
    }
    return when(is_flat(body), _replace_all(body, replacements)).otherwise(
        _replace_top_level(body, replacements)
    )


def unwrap_fields(body: Column) -> Column:
    """Replace every top-level type wrapper with its string value."""
    key_pattern = _name_pattern(ID_WRAPPER, DATE_WRAPPER)
    replacements = {rf"\{{\s*+{key_pattern}({STRING_TOKEN})\s*+\}}": "$1"}
    # If no nested values remain after unwrapping, all wrappers were at the top level.
    fast_path = let(
        _replace_all(body, replacements),
        lambda unwrapped: when(
            is_flat(unwrapped) & ~unwrapped.contains("["), unwrapped
        ),
    )
    return coalesce(fast_path, _replace_top_level(body, replacements))


def extract_wrapped_string(value: Column, wrapper: str) -> Column:
    """Extract the string from a VARIANT that is exactly the given wrapper, or return null."""
    is_wrapper = schema_of_variant(value) == f"OBJECT<`{wrapper}`: STRING>"
    return when(is_wrapper, variant_get(value, f"$['{wrapper}']", "string"))


def unwrap_string(value: Column) -> Column:
    """Extract the string from a VARIANT holding an ID wrapper, a date wrapper or a plain string."""
    return coalesce(
        extract_wrapped_string(value, ID_WRAPPER),
        extract_wrapped_string(value, DATE_WRAPPER),
        when(schema_of_variant(value) == "STRING", value.cast("string")),
    )
