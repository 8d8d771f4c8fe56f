"""Test number parsing, timestamp parsing and column type coercion. The malformed values are synthetic."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skytally.functions.numbers import to_integer, to_number
from skytally.functions.times import to_time, to_time_with_rollover
from skytally.operators.columns import coerce_column, typed_projection
from skytally.operators.time_guessing import with_inferred_timestamp
from skytally.queries.cleaning import coerce_columns, guess_event_times
from tests.helpers import rows, utc


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows(df.select("text", parser(F.col("text")))))


def test_parses_numbers(spark):
    expected = {
        "45": 45,
        "45.": 45,
        ".5": 0.5,
        " +1e3\t": 1000,
        "2d": 2,
        "-INF": -math.inf,
        "1e999": math.inf,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "0x1p3",
            "41,5",
            "5 min",
            "nan",
            "\x015",
            "−4",
            "9" * 100_000 + "x",
        ]
    )
    assert parse_texts(spark, to_number, expected) == expected
    assert math.isnan(parse_texts(spark, to_number, ["NaN"])["NaN"])


def test_parses_integers(spark):
    expected = {" 4 ": 4, "-1": -1, "+03": 3, "3.0": None, "2147483648": None, "": None}
    assert parse_texts(spark, to_integer, expected) == expected


def test_strict_parsing_returns_null_for_invalid_timestamps(spark):
    expected = {
        "3/5/2001 9:05": utc("2001-03-05 09:05"),
        "03/14/2021 02:30": utc("2021-03-14 02:30"),
    }
    expected |= dict.fromkeys(
        [
            "3/5/2001 24:00",
            "02/30/2001 10:00",
            "3/5/01 9:05",
            "3/5/2001 9:05:00",
            "3/5/2001",
        ]
    )
    assert parse_texts(spark, to_time, expected) == expected


def test_rollover_normalizes_out_of_range_fields(spark):
    expected = {
        "3/5/2001 24:00": utc("2001-03-06 00:00"),
        "02/30/2001 10:00": utc("2001-03-02 10:00"),
        "13/1/2001 0:75": utc("2002-01-01 01:15"),
        "0/0/2001 0:00": utc("2000-11-30 00:00"),
        "3/5/2001": None,
    }
    assert parse_texts(spark, to_time_with_rollover, expected) == expected


def test_timestamp_inference_parses_common_formats(spark):
    expected = {
        "3/5/2001 9:05": "2001-03-05 09:05",
        "3/5/2001 24:00": "2001-03-06 00:00",
        "3/5/2001": "2001-03-05",
        "3-5-2001 9:05:30": "2001-03-05 09:05:30",
        "25/3/2001 9:05": "2001-03-25 09:05",
        "5.3.2001 21h15": "2001-03-05 21:15",
        "3/5/10 9:05": "2010-03-05 09:05",
        "1/1/11 0:10": "2011-01-01 00:10",
        "3/5/12 9:05": "1912-03-05 09:05",
        "Mon Mar  5 09:05:00 2001": "2001-03-05 09:05",
        "Mon Mar  5 09:05:00 PST 2001": "2001-03-05 17:05",
        "20010305090500": "2001-03-05 09:05",
        "200103050905": "2001-03-05 09:05",
        "9:05 3/5/2001": "2001-03-05 09:05",
        "9 pm on March 5, 2001": "2001-03-05 21:00",
        "3/5/2001 9:05 PM EST": "2001-03-06 02:05",
        "983783100": "2001-03-05 09:05",
        "983783100500": "2001-03-05 09:05:00.500",
        " 3/5/2001  9:05 or so": "2001-03-05 09:05",
        "2001-03-05 09:05:00": "2001-03-05 09:05",
        "2001/3/5": "2001-03-05",
        "2001-03-05T09:05:00.25Z": "2001-03-05 09:05:00.250",
        "2001-03-05T00:05:00+05:30": "2001-03-04 18:35",
        "20010305T090500": "2001-03-05 09:05",
        "Mon, 05 Mar 2001 09:05:00 -0800": "2001-03-05 17:05",
        "March 5th, 2001 at 9 pm": "2001-03-05 21:00",
        "the 1st of August 2001, about 12:30 A.M.": "2001-08-01 00:30",
        "Sept. 5 2001 12:00PM": "2001-09-05 12:00",
        "5-Mar-01": "2001-03-05",
        "1000000000": "2001-09-09 01:46:40",
        "1000000000500": "2001-09-09 01:46:40.500",
    }
    invalid = [
        None,
        "",
        "last summer",
        "2/30/2001",
        "13/13/2001",
        "3/5/2001 24:01",
        "3/5/2001 13:00 pm",
        "9:05",
        "42",
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*expected, *invalid]], "text string"
    )
    inferred = rows(
        with_inferred_timestamp(df, "text", latest=F.lit(utc("2010-06-01")))
    )
    assert {text: ts for text, ts, _ in inferred if ts} == {
        text: utc(time) for text, time in expected.items()
    }
    assert all((ts is None) == (time_format is None) for _, ts, time_format in inferred)


def test_timestamp_inference_matches_fixed_formats_and_parses_more_values(
    spark, awkward_dir
):
    coerced = {
        text: ts
        for text, ts in rows(
            coerce_columns(spark, awkward_dir).select("datetime", "ts")
        )
        if ts
    }
    inferred = rows(
        guess_event_times(spark, awkward_dir).select("datetime", "ts", "rescued")
    )
    assert coerced.items() < {(text, ts) for text, ts, _ in inferred if ts}
    assert {"3/5/2001 24:00", "1/1/01 1:00"} <= {
        text for text, _, rescued in inferred if rescued
    }


def test_unknown_target_type_and_time_format_are_rejected(spark):
    df = spark.createDataFrame([("1",)], "value string")
    with pytest.raises(ValueError, match="Unknown target type 'money'"):
        coerce_column(df, "value", "money")
    with pytest.raises(ValueError, match="may only use the letters"):
        coerce_column(df, "value", "timestamp", time_formats=["h:mm a"])


def test_strict_coercion_rejects_invalid_text_but_allows_missing_values(spark):
    def coerce_strict(*texts):
        df = spark.createDataFrame([(text,) for text in texts], "value string")
        return [
            row.value
            for row in coerce_column(df, "value", "double", strict=True).collect()
        ]

    assert coerce_strict("1.5", "", None) == [1.5, None, None]
    with pytest.raises(
        SparkRuntimeException, match="Column value holds text that is no double: 5 min"
    ):
        coerce_strict("1.5", "5 min")


def test_projection_preserves_already_typed_columns(spark):
    row = (1, utc("1969-12-31 23:59:59.5"), 0.1)
    df = spark.createDataFrame([row], "id bigint, ts timestamp, x double")
    assert rows(
        typed_projection(df, {"ts": "timestamp", "x": "double"}, keep=["id"])
    ) == [row]
