"""Code normalising and date parsing agree with plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dimloom.functions.parsing import normalise_code, parse_timestamp

ASCII_INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_code(raw):
    if raw is None:
        return None
    text = raw.strip(" \t")
    if text == "":
        return None
    if ASCII_INTEGER.fullmatch(text):
        digits = text.lstrip("+-").lstrip("0") or "0"
        return "-" + digits if text.startswith("-") and digits != "0" else digits
    return text


def expected_time(raw):
    if raw is None:
        return None
    text = raw.strip(" \t")
    for shape, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                       (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


CODE_TEXT = st.one_of(st.none(), st.text(alphabet=list(" \t+-0123456789.xNA٣"), max_size=8))
# Date-like text: digits in date shapes, with blanks, impossible days and stray characters.
DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t"])),
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60)),
    st.text(alphabet=list("0123456789-: /T"), max_size=19),
)


def _apply(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expression("v")).orderBy("i").collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(CODE_TEXT, min_size=1, max_size=30))
def test_normalise_code_matches_rule(spark, values):
    assert _apply(spark, values, normalise_code) == [expected_code(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=30))
def test_parse_timestamp_matches_rule(spark, values):
    assert _apply(spark, values, parse_timestamp) == [expected_time(v) for v in values]
