"""Parse timestamps in common formats, inferring the format for each row."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.evaluation import evaluate_once
from skytally.functions.text import matches
from skytally.functions.times import seconds_at_midnight, to_time, utc_date

# English month and weekday names. Three-letter abbreviations are also accepted.
MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# Words that do not affect the timestamp and are stripped before parsing.
FILLER_WORDS = (
    "about",
    "approx",
    "approximately",
    "around",
    "at",
    "circa",
    "of",
    "on",
    "or so",
    "the",
)

# UTC offsets in hours for common time zone abbreviations. CST is US Central and BST is British Summer Time.
ZONE_OFFSETS = {
    **{
        "hst": -10,
        "akst": -9,
        "akdt": -8,
        "pst": -8,
        "pdt": -7,
        "mst": -7,
        "mdt": -6,
        "cst": -6,
        "cdt": -5,
    },
    **{
        "est": -5,
        "edt": -4,
        "bst": 1,
        "cet": 1,
        "cest": 2,
        "eet": 2,
        "eest": 3,
        "jst": 9,
        "aest": 10,
        "aedt": 11,
    },
}


def _build_name_pattern(names: list[str]) -> str:
    return "|".join([*names, *(name[:3] for name in names)])


_NOISE_PATTERN = rf"\b(?:{'|'.join(FILLER_WORDS)}|{_build_name_pattern(WEEKDAYS)})\b\.?|(?<=\d)(?:st|nd|rd|th)\b|~|,(?=\s)"
_FIELD_PATTERNS = {
    "YYYY": r"(?<year>\d{4})",
    "YY": r"(?<year>\d{4}|\d\d)",
    "MMM": rf"(?<month>sept|{_build_name_pattern(MONTHS)})\.?",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "DD": r"(?<day>\d\d)",
    "D": r"(?<day>\d\d?)",
}

# Date formats in priority order. Month-first is assumed unless the month would exceed 12.
_DATE_PATTERNS = {
    name: re.sub(
        "|".join(_FIELD_PATTERNS), lambda match: _FIELD_PATTERNS[match[0]], template
    )
    for name, template in {
        "month_first": "(?!1[3-9]|[2-9][0-9])M[/-]D[/-]YY",
        "year_first": "YYYY[/.-]M[/.-]D",
        "day_first": "D[/.-]M[/.-]YY",
        "month_name_first": "MMM[ -]D[ ,-]YY",
        "day_before_month_name": r"D\.?[ /-]MMM[ /-]YY",
        "compact": "YYYYMMDD",
    }.items()
}

# Matches a trailing time of day. Groups: hour, minute, second, fraction, AM/PM marker and UTC offset.
_TIME_PATTERN = (
    r"(?: |(?<=\d)t)(?=\d\d?(?:[:h]| ?[ap])|(?<=t)\d{4})"
    r"(\d\d?)(?:[:h]?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?: ?([ap])\.?m\.?)?(?: ?(?:z|utc|gmt))?(?: ?([+-])(0\d|1[0-4])(?::?([0-5]\d))?)?$"
)

# Rewrite rules that move the time to the end from before the year or from the start, and split all-digit timestamps.
_LEADING_TIME_PATTERN = r"\d\d?(?:(?::\d\d){1,2}(?: ?[ap]\.?m\.?)?| ?[ap]\.?m\.?)(?: ?(?:z|utc|gmt))?(?: ?[+-]\d\d:?\d\d)?"
_REORDERINGS = {
    rf"^(.+) ({_LEADING_TIME_PATTERN}) (\d{{4}})$": "$1 $3 $2",
    rf"^({_LEADING_TIME_PATTERN}) (.+)$": "$2 $1",
    r"^(\d{8})(\d{4}|\d{6})$": "$1t$2",
}
_PARTS = (
    "date",
    "hour",
    "minute",
    "second",
    "fraction",
    "half",
    "zone_sign",
    "zone_hour",
    "zone_minute",
)


def _part(name: str) -> Column:
    return F.coalesce(F.get("_parts", _PARTS.index(name)), F.lit(""))


def _number(name: str) -> Column:
    return F.concat(F.lit("0"), _part(name)).try_cast("long")


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, strip filler words and collapse whitespace."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(text), _NOISE_PATTERN, " "), r"\s+", " "
        )
    )


def _parts(normalised: Column) -> Column:
    """Split normalised text into :data:`_PARTS`. Newlines are a safe delimiter because normalisation removes them."""
    zone_pattern = rf"\b(?:{'|'.join(ZONE_OFFSETS)})\b"
    offsets = F.create_map(
        *(
            F.lit(item)
            for name, hours in ZONE_OFFSETS.items()
            for item in (name, f"{hours:+03d}00")
        )
    )
    offset = F.coalesce(
        F.try_element_at(offsets, F.regexp_extract(normalised, zone_pattern, 0)),
        F.lit(""),
    )
    text = F.regexp_replace(normalised, zone_pattern, offset)
    for pattern, replacement in _REORDERINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.split(
        F.regexp_replace(
            text,
            _TIME_PATTERN,
            "".join(f"\n${group}" for group in range(1, len(_PARTS))),
        ),
        "\n",
    )


def _date_fields() -> Column:
    """Return (format name, year, month, day) as a string array, or null if no format matches."""
    date = _part("date")
    candidates = [
        F.when(
            matches(date, pattern),
            F.regexp_replace(date, f"^{pattern}$", name + " ${year} ${month} ${day}"),
        )
        for name, pattern in _DATE_PATTERNS.items()
    ]
    return F.split(F.coalesce(*candidates), " ")


def _date(latest: Column) -> Column:
    year_text, month_text, day_text = (
        F.get("_fields", position) for position in (1, 2, 3)
    )
    month_from_name = F.array_position(
        F.lit([name[:3] for name in MONTHS]), F.substring(month_text, 1, 3)
    )
    month = F.when(month_from_name > 0, month_from_name.cast("int")).otherwise(
        month_text.try_cast("int")
    )
    year = year_text.try_cast("int")
    max_year = F.year(utc_date(latest)) + 1
    year = F.when(
        F.length(year_text) == 2, max_year - F.pmod(max_year - year, 100)
    ).otherwise(year)
    midnight = F.try_make_timestamp_ntz(
        year, month, day_text.try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(year > 0, midnight.cast("date"))


def _micros_into_utc_day() -> Column:
    hour = _number("hour")
    minute = _number("minute")
    second = _number("second")
    am_pm = _part("half")
    hour = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    local_seconds = hour * 3600 + minute * 60 + second
    offset_seconds = _number("zone_hour") * 3600 + _number("zone_minute") * 60
    utc_seconds = local_seconds - F.when(
        _part("zone_sign") == "-", -offset_seconds
    ).otherwise(offset_seconds)
    micros = utc_seconds * 1_000_000 + F.rpad(_part("fraction"), 6, "0").try_cast(
        "long"
    )
    return F.when((minute < 60) & (second < 60) & (local_seconds <= 24 * 3600), micros)


def with_inferred_timestamp(
    df: DataFrame, text_column: str, latest: Column
) -> DataFrame:
    """Add the parsed ``ts`` and its detected format, ``notation``. Both are null if the text is not a valid timestamp.

    Supports common numeric date orders, month names, ISO 8601, 12-hour times, 24:00, time zone offsets and
    abbreviations, and epoch seconds or milliseconds. The time zone defaults to UTC. A two-digit year resolves to the
    most recent matching year up to the year after ``latest``. That is typically the report's arrival time, which may
    slightly precede the event.
    """
    fallback_text = F.when(F.col("_usual").isNull(), F.trim(F.col(text_column)))
    micros_per_unit = F.when(matches(fallback_text, r"\d{9,10}"), 1_000_000).when(
        matches(fallback_text, r"\d{12,13}"), 1000
    )
    epoch_micros = micros_per_unit * fallback_text.try_cast("long")
    calendar_micros = seconds_at_midnight(F.col("_date")) * 1_000_000 + F.col("_micros")
    format_name = F.when(F.col("_usual").isNotNull(), "month_first").when(
        F.col("ts").isNotNull(),
        F.when(calendar_micros.isNotNull(), F.get("_fields", 0)).otherwise("epoch"),
    )
    # Fast path: rows in the default format are null in every later step, so those steps add almost no cost.
    steps = {
        "_usual": to_time(F.col(text_column)),
        "_tidy": _normalise_text(fallback_text),
        "_parts": _parts(F.col("_tidy")),
        "_fields": F.when(F.col("_parts").isNotNull(), _date_fields()),
        "_date": F.when(F.col("_fields").isNotNull(), _date(latest)),
        "_micros": F.when(F.col("_date").isNotNull(), _micros_into_utc_day()),
    }
    for name, step in steps.items():
        df = df.select("*", evaluate_once([step.alias(name)]))
    ts = F.coalesce(
        "_usual", F.timestamp_micros(F.coalesce(calendar_micros, epoch_micros))
    )
    return df.withColumn("ts", ts).withColumn("notation", format_name).drop(*steps)
