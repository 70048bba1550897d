"""Checks and casts of record values that arrive as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def datetime_from_text(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of text written yyyy-MM-dd HH:mm:ss, else NULL.

    The pattern fixes the layout; the cast rejects impossible dates and times
    such as 2021-02-30 25:61:00. TIMESTAMP_NTZ keeps the hour independent of
    the session time zone.
    """
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def double_from_text(text: Column) -> Column:
    """DOUBLE of numeric text (NaN allowed), else NULL; a type suffix as in 1.5d is not numeric."""
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text.try_cast("double"))


def bigint_from_text(text: Column) -> Column:
    """BIGINT of integer text that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
