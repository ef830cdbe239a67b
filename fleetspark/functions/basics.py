"""General-purpose column expression helpers."""

import json
import operator
import string
import sys
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    struct,
    transform,
    translate,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) <= sys.float_info.max, value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def named_struct(**fields: Column | str) -> Column:
    """Build a struct from the given fields, in order. Strings are treated as column names."""
    return struct(
        *(
            (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in fields.items()
        )
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expression into it.
    It cannot do so through a generator, so an expensive expression is evaluated only once.
    """
    return explode(array(value))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` takes seconds per JVM to set up Unicode tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
