"""Strict date parsing. Invalid input returns null regardless of the session's parser settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def extract_snapshot_date(path: Column | str) -> Column:
    """Extract the date from the first `_yyyyMMdd.json` in a path, ignoring any other digits."""
    date_str = F.regexp_extract(path, r"_(?:0000[0-9]{4}|([0-9]{8}))\.json", 1)
    return F.overlay(F.overlay(date_str, F.lit("-"), 7, 0), F.lit("-"), 5, 0).try_cast(
        "date"
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date formatted exactly as yyyy-MM-dd; return null otherwise."""
    return F.regexp_extract(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def recency_sort_key(date: Column | str) -> Column:
    """Return an ascending sort key that puts the latest date first and nulls last."""
    return F.coalesce(-F.unix_date(date), F.lit(2**31 - 1)).alias("age")


def validate_run_date(value: dt.date | str | None) -> dt.date:
    """Validate and parse a run date. Jobs never read the clock, so retries use the same paths."""
    if not value:
        raise ValueError("a run date is required")
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
