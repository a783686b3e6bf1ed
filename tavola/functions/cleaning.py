"""Turning the dirty text columns of dispatch rows into typed values.

Dispatch feeds write pickup times, distances and durations as free text (``'18km'``,
``'12.3 km'``, ``'27 minutes'``, ``'31mins'``) and spell a missing value ``''``, ``'null'`` or NULL.
Each function here is one column expression; none raises on bad input, they give NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DISTANCE_TYPE = "decimal(12,3)"
# Spellings of "no value" in the text feeds.
MISSING_TEXT = ("", "null")


def pickup_time(text: Column) -> Column:
    """Trimmed text parsed as ``yyyy-MM-dd HH:mm:ss`` into a zone-less timestamp, else NULL.

    The parse that decides validity never fails; the value is then read as a wall-clock time
    without passing through the session time zone.
    """
    trimmed = F.trim(text)
    parses = F.try_to_timestamp(trimmed, F.lit(PICKUP_FORMAT)).isNotNull()
    return F.to_timestamp_ntz(F.when(parses, trimmed), F.lit(PICKUP_FORMAT))


def is_delivered(text: Column) -> Column:
    """A dispatch is delivered exactly when its pickup time parses."""
    return F.coalesce(F.try_to_timestamp(F.trim(text), F.lit(PICKUP_FORMAT)).isNotNull(),
                      F.lit(False))


def distance_km(text: Column) -> Column:
    """Kilometres: letters and white space removed, the rest read as a decimal, else NULL."""
    number = F.regexp_replace(text, r"[A-Za-z\s]+", "")
    return F.when(number != "", number.try_cast(DISTANCE_TYPE))


def duration_min(text: Column) -> Column:
    """Whole minutes: the digits of the text read as an int, NULL when there are none."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def missing_to_null(text: Column) -> Column:
    """Trimmed text, NULL when it is one of the spellings of a missing value."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin(*MISSING_TEXT), trimmed)


def cancellation_reason(text: Column) -> Column:
    """A reason normalised for grouping: lower case, single inner spaces, trimmed; NULL if missing."""
    normal = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(~normal.isin(*MISSING_TEXT), normal)
