"""Epoch strings and mail Date headers to timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# Integer epochs above this are milliseconds.
MILLIS_THRESHOLD = 10_000_000_000

# English month abbreviations in calendar order.
MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

# Accepted Date header layout: optional weekday and comma, day, month
# abbreviation, four-digit year, hh:mm[:ss], a numeric or GMT/UTC zone, then
# an optional parenthesized comment.
HEADER_DATE = (
    r"(?i)^\s*(?:[a-z]+\s*,\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"\s+([+-]\d{4}|gmt|utc)(?:\s*\([^)]*\))?\s*$"
)


def epoch_to_timestamp(raw: Column) -> Column:
    """Integer epoch string to a UTC timestamp.

    Values above 10^10 are milliseconds and are floored to seconds. Anything
    that is not an optionally signed integer, or that falls outside years
    1 to 9999, gives null.
    """
    n = F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("long"))
    seconds = F.when(n > MILLIS_THRESHOLD, F.floor(n / 1000)).otherwise(n)
    in_range = (seconds >= MIN_EPOCH_SECONDS) & (seconds <= MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def header_date_to_timestamp(raw: Column) -> Column:
    """Mail Date header to an instant, or null when it does not parse."""
    def g(i: int) -> Column:
        return F.regexp_extract(raw, HEADER_DATE, i)

    matched = raw.rlike(HEADER_DATE)
    pos = F.instr(F.lit(MONTHS), F.lower(g(2)))
    month = F.when((pos > 0) & (pos % 3 == 1), ((pos + 2) / 3).cast("int"))
    zone = F.upper(g(7))
    offset = F.when(zone.isin("GMT", "UTC"), F.lit("+0000")).otherwise(zone)
    second = F.when(g(6) == "", F.lit("00")).otherwise(g(6))
    text = F.format_string(
        "%s-%02d-%02d %02d:%s:%s %s",
        g(3), month, g(1).cast("int"), g(4).cast("int"), g(5), second, offset,
    )
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(matched & month.isNotNull(), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    local = ts.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))


def utc_midnight(day: Column) -> Column:
    """The instant at which ``day`` starts in UTC."""
    return F.to_timestamp(F.concat(day.cast("string"), F.lit(" 00:00:00+00:00")))
