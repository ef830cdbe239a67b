"""Naive Python reference implementations of the document rules, and an edge-case JSON generator."""

import json
import math
import random
import re
from decimal import Decimal


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def load(text, number=Decimal):
    """Parse a JSON object, returning None if the text is malformed or not an object."""
    try:
        value = json.loads(
            text,
            parse_float=number,
            parse_int=number,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str | Decimal) else None


def as_number(value):
    text = as_text(value)
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def type_name(value):
    names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return names.get(type(value), "null")


def unwrap_extended_json(document):
    def unwrap(value):
        if isinstance(value, dict) and set(value) in ({"$oid"}, {"$date"}):
            (inner,) = value.values()
            return inner if isinstance(inner, str) else value
        return value

    return {name: unwrap(value) for name, value in document.items()}


def wrap_extended_json(document, wrappers):
    return {
        name: (
            {wrappers[name]: value}
            if name in wrappers and isinstance(value, str)
            else value
        )
        for name, value in document.items()
    }


_FIELD_NAMES = (
    "a",
    "b",
    "_id",
    "serviced",
    "$oid",
    "$date",
    "A",
    "",
    ":1,",
    'x"_id',
    "é}",
    "k\\",
)
_NUMBERS = "0 -0 7 1.5 1.50 -2e3 1E+2 1e999 0.1e-2 123456789012345678901234567890123456789012345"
_STRINGS = (
    "",
    "x",
    "1.5",
    " 1",
    "1d",
    "NaN",
    "[1]",
    "{",
    "}",
    '":1,',
    "\\",
    "é\n😀",
    "true",
    "0",
)


def generate_edge_case_documents(count, seed=0):
    """Generate synthetic JSON documents; about one in five is deliberately corrupted."""
    rng = random.Random(seed)

    def random_whitespace():
        return rng.choice(("", "", "", "", " ", "\r\n\t"))

    def encode_string(text):
        encoded = json.dumps(text, ensure_ascii=rng.random() < 0.5)
        return encoded.replace("i", "\\u0069") if rng.random() < 0.2 else encoded

    def random_object(depth):
        names = rng.sample(_FIELD_NAMES, rng.randint(0, 7 if depth == 0 else 2))
        pairs = (
            f"{random_whitespace()}{encode_string(name)}{random_whitespace()}:{random_whitespace()}{random_value(depth + 1)}"
            for name in names
        )
        return "{" + ",".join(pairs) + random_whitespace() + "}"

    def random_value(depth):
        kind = rng.randrange(11 if depth < 4 else 8)
        if kind < 4:
            return encode_string(rng.choice(_STRINGS))
        if kind < 7:
            return rng.choice(_NUMBERS.split())
        if kind == 7:
            return rng.choice(("true", "false", "null"))
        if kind == 8:
            return f"{{{random_whitespace()}{encode_string(rng.choice(('$oid', '$date')))}:{random_value(4)}{random_whitespace()}}}"
        if kind == 9:
            return (
                "["
                + ", ".join(random_value(depth + 1) for _ in range(rng.randrange(3)))
                + "]"
            )
        return random_object(depth)

    def corrupt(text):
        position = rng.randrange(len(text))
        return rng.choice(
            (
                text[:position],
                text[:position] + text[position + 1 :],
                text[:position] + rng.choice("\t\"',]0") + text[position:],
                text + rng.choice((" x", "}", "]", ",{}", "{}", '],"a":[{}')),
                f"[{text}]",
            )
        )

    documents = (
        random_whitespace() + random_object(0) + random_whitespace()
        for _ in range(count)
    )
    documents = (corrupt(text) if rng.random() < 0.2 else text for text in documents)
    return [text for text in documents if _is_in_scope(text)]


def _is_in_scope(text):
    """Return False for JSON with duplicate keys or unpaired surrogates.

    Corruption can produce either, but neither occurs in stored documents.
    """

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise KeyError
        return dict(pairs)

    try:
        json.dumps(
            json.loads(text, object_pairs_hook=reject_duplicate_keys),
            ensure_ascii=False,
        ).encode()
    except (KeyError, UnicodeEncodeError):
        return False
    except ValueError:
        return True
    return True
