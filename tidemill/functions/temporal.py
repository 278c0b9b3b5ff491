"""Timestamp and calendar period expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, extract, from_csv, lit, month, trunc, when

# Matches yyyy-MM-dd HH:mm:ss, excluding year 0000, which is not a valid calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a ``timestamp_ntz``, returning null for invalid dates or text that does not match ``pattern`` exactly.

    ``pattern`` is a Spark datetime pattern and defaults to ``yyyy-MM-dd HH:mm:ss``.
    """
    if pattern is None:
        return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # try_to_timestamp would convert through the session time zone and shift times that fall in a DST gap.
    return from_csv(
        text, "time timestamp_ntz", {"timestampNTZFormat": pattern, "sep": "\x01"}
    )["time"]


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two ``timestamp_ntz`` values, e.g. 0 for 23:00 to 01:00 the next day."""
    return extract(lit("DAY"), end - start).cast("bigint")


def period_start(date: Column, grain: str) -> Column:
    """Truncate a date to its ``month``, ``season`` or ``year``. Seasons start in March, June, September and December."""
    if grain == "season":
        return add_months(trunc(date, "month"), -(month(date) % 3))
    if grain in ("month", "year"):
        return trunc(date, grain)
    raise ValueError(f"unknown grain {grain!r}")
