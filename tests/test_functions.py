"""Parsing and normalising catalog text, on hand-built odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from dimloom.functions.parsing import is_integer_code, normalise_code, parse_timestamp
from dimloom.functions.text import fill_null_sentinel, lowercase_columns


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_parse_timestamp_accepts_only_real_days_and_times(spark):
    values = ["2022-01-01", " 2022-01-01\t", "2018-05-21 07:27:58", "2023-02-30", "2022-13-01",
              "01/02/2022", "2022-01-01T00:00:00", "2022-01-01 24:00:00", "", None, "2022-1-1",
              "2024-02-29", "2023-02-29", "  ", "2022-01-01 7:27:58"]
    got = _one_column(spark, values, parse_timestamp)
    assert got == [dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1), dt.datetime(2018, 5, 21, 7, 27, 58),
                   None, None, None, None, None, None, None, None, dt.datetime(2024, 2, 29), None, None, None]


def test_parse_timestamp_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        got = _one_column(spark, ["2022-03-13 02:30:00"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2022, 3, 13, 2, 30)]


def test_normalise_code_cases(spark):
    values = [" -1", "007", "+3", "-0", "1.0", "NA", "x7", "", "  ", None, "\t241", "205 ", "-007",
              "+0", "123456789012345678901234567890123456789012", "n/a"]
    got = _one_column(spark, values, normalise_code)
    assert got == ["-1", "7", "3", "0", "1.0", "NA", "x7", None, None, None, "241", "205", "-7",
                   "0", "123456789012345678901234567890123456789012", "n/a"]


def test_is_integer_code(spark):
    got = _one_column(spark, [" 5", "+3", "-0", "1.0", None, "", "x"], is_integer_code)
    assert got == [True, True, True, False, False, False, False]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,25}[ \t]{0,2}\Z"), min_size=1, max_size=10))
def test_normalised_integers_keep_their_value(spark, values):
    got = _one_column(spark, values, normalise_code)
    for raw, code in zip(values, got):
        assert int(raw.strip(" \t")) == int(code)
        assert code == str(int(code))


def test_lowercase_and_fill_keep_blanks_and_accents(spark):
    # Rating labels made up for the test: accents, padding, empty text and null.
    df = spark.createDataFrame([("ÉLITE", " High "), ("", None), (None, "Mid - High")], "a string, b string")
    lowered = lowercase_columns(df, ["a", "b"])
    assert [tuple(r) for r in lowered.collect()] == [("élite", " high "), ("", None), (None, "mid - high")]
    filled = fill_null_sentinel(lowered, ["a", "b"])
    assert [tuple(r) for r in filled.collect()] == [("élite", " high "), ("", "-1"), ("-1", "mid - high")]
    twice = lowercase_columns(lowered, ["a", "b"])
    assert twice.collect() == lowered.collect()
