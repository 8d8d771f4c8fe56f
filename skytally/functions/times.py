"""Timestamp parsing, formatting and arithmetic, always in UTC."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.text import matches

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000

# The timestamp format used in reports, and the additional formats accepted by lenient parsing.
REPORT_FORMAT = "M/d/yyyy H:mm"
COMMON_FORMATS = (REPORT_FORMAT, "M/d/yyyy H:mm:ss", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")


def _format_to_regex(time_format: str) -> str:
    """Convert a numeric datetime format to a regex: ``M`` matches one or two digits, ``MM`` exactly two."""
    if re.search("[A-Za-z]", re.sub("[yMdHms]", "", time_format)):
        raise ValueError(
            f"Time format {time_format!r} may only use the letters y, M, d, H, m and s"
        )
    return re.sub(
        r"([yMdHms])\1*",
        lambda match: r"\d{1,2}" if len(match[0]) == 1 else rf"\d{{{len(match[0])}}}",
        re.escape(time_format),
    )


def to_time(text: Column, formats: Sequence[str] = (REPORT_FORMAT,)) -> Column:
    """Parse text as a UTC timestamp. Return null if no format matches the entire string or the time is invalid."""
    utc_text = F.concat(text, F.lit("Z"))
    candidates = [
        F.when(
            matches(text, _format_to_regex(time_format)),
            F.try_to_timestamp(utc_text, F.lit(f"{time_format}X")),
        )
        for time_format in formats
    ]
    return F.coalesce(*candidates)


def to_time_with_rollover(text: Column) -> Column:
    """Parse the report format like :func:`to_time`, but roll over out-of-range fields: 2/30/2001 24:00 is 3 March."""
    fields = F.split(
        F.when(matches(text, _format_to_regex(REPORT_FORMAT)), text), "[/ :]"
    )
    month, day, year, hour, minute = (fields[index].cast("int") for index in range(5))
    date = F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )
    return F.timestamp_seconds(seconds_at_midnight(date) + hour * 3600 + minute * 60)


def seconds_at_midnight(date: Column) -> Column:
    """Return the epoch seconds at the start of a UTC day."""
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two timestamps, each truncated to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 60.0


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, without fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def start_of_year(year: int) -> Column:
    """Return the timestamp at the start of a UTC year."""
    return F.lit(f"{year:04d}-01-01 00:00:00Z").cast("timestamp")
