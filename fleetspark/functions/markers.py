"""Derive the predicted class, confidence and map marker style from a failure probability."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, greatest, lit, lpad, when

# Minimum confidence for a predicted failure to trigger an alert.
ALERT_THRESHOLD = 0.8


def predicted_class(failure_probability: Column) -> Column:
    """Return 1 for a predicted failure, otherwise 0. A probability of exactly 0.5 maps to 0."""
    return (failure_probability > 0.5).cast("int")


def confidence(failure_probability: Column) -> Column:
    """Return the probability of the predicted class, which is always at least 0.5."""
    return greatest(failure_probability, 1 - failure_probability)


def is_alert(
    failure_probability: Column, threshold: float | Column = ALERT_THRESHOLD
) -> Column:
    """Check whether a failure is predicted with a confidence of at least ``threshold``."""
    return (failure_probability > 0.5) & (failure_probability >= threshold)


def marker_style(
    failure_probability: Column, threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return ``red`` for an alert, otherwise ``green``.

    Machines with a null score are also red because they cannot be assumed healthy.
    """
    return when(~is_alert(failure_probability, threshold), "green").otherwise("red")


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, left-padded to six characters.

    Casting to decimal first removes floating-point error, so ties always round up.
    """
    percent = (share.cast("decimal(14, 12)") * 100).cast("decimal(5, 1)")
    return lpad(percent.cast("string"), 6, " ")


def format_tooltip(machine_id: Column, share: Column) -> Column:
    """The label of a marker, such as ``Device M1 (confidence:  87.5%)``."""
    return concat_ws(
        "",
        lit("Device "),
        machine_id,
        lit(" (confidence:"),
        format_percent(share),
        lit("%)"),
    )
