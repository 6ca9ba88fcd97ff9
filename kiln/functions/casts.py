"""Casts: strict ones that fail the job on bad text, lenient ones that give null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Plain decimal numbers. A cast alone also takes type suffixes (12f), hexadecimal floats and NaN.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMBER_TYPES = {"double", "float", "bigint", "int"}


def _value(text: Column, to: str) -> Column:
    value = text.try_cast(to)
    return F.when(text.rlike(PLAIN_NUMBER), value) if to in NUMBER_TYPES else value


def lenient_cast(text: Column, to: str) -> Column:
    """Cast, giving null for text that is not a valid value."""
    return _value(text, to)


def strict_cast(text: Column, to: str, name: str, required: bool = False) -> Column:
    """Cast, failing the job when a non-null text is not a valid value.

    With ``required`` a null text fails the job too, for columns that must be
    present in every row. Built from ``try_cast`` and ``raise_error`` so that it
    fails the same way whether or not the session runs in ANSI mode.
    """
    value = _value(text, to)
    message = F.concat(F.lit(f"cannot cast {name} to {to}: "), text)
    checked = F.when(text.isNotNull() & value.isNull(), F.raise_error(message))
    if required:
        checked = checked.when(text.isNull(), F.raise_error(F.lit(f"{name} is missing")))
    return checked.otherwise(value)


def strict_date(text: Column, fmt: str, name: str) -> Column:
    """Parse a date with a fixed pattern, failing the job on non-null text that does not parse."""
    value = F.try_to_date(text, fmt)
    message = F.concat(F.lit(f"cannot parse {name} as {fmt}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def flag_true(text: Column) -> Column:
    """True only for the exact text ``True``; anything else, null included, is false."""
    return text.eqNullSafe(F.lit("True"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a zone-less UTC timestamp, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz"))
