"""Parsing and normalising the text fields of catalog lines.

Every function returns a Column built from Spark's built-in expressions, so the work stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break.
# Blanks stripped around dates and codes: spaces and tabs.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+\z"
# Accepted date shapes: a calendar day, or a day with a time to the second.
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# An integer written as an optional sign followed by digits.
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_blanks(column: str | Column) -> Column:
    """Remove spaces and tabs at both ends; null stays null."""
    return F.regexp_replace(_col(column), _EDGE_BLANKS, "")


def parse_timestamp(column: str | Column) -> Column:
    """Text to a zone-less timestamp.

    Surrounding blanks are removed, then only ``yyyy-MM-dd`` (midnight) and
    ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time are accepted. Anything else, such as
    another format, an impossible day or hour, empty text or null, gives null and never
    fails the job. The cast to ``timestamp_ntz`` does not depend on the session time zone.
    """
    text = strip_blanks(column)
    return F.when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def is_integer_code(column: str | Column) -> Column:
    """True when the code, blanks stripped, is an optional sign followed by digits."""
    return F.coalesce(strip_blanks(column).rlike(_INTEGER_SHAPE), F.lit(False))


def normalise_code(column: str | Column) -> Column:
    """One canonical text form per code.

    Blanks are stripped at both ends. An optional sign followed by digits becomes the
    integer in plain decimal: no plus sign, no leading zeros, and ``-0`` is ``0``. Empty
    text and null give null. Any other text is kept as stripped. The rewrite is textual,
    so integers longer than any numeric type keep every digit.
    """
    text = strip_blanks(column)
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    as_integer = F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("string"))
        .when(text.rlike(_INTEGER_SHAPE), as_integer)
        .otherwise(text)
    )


def integer_code_sort_key(code: str | Column) -> Column:
    """Sort key that orders integer codes numerically above every non-integer code.

    Applied to a normalised code. The key is a struct of (is integer, numeric value, text);
    the text breaks the remaining ties in binary order, so larger keys win.
    """
    code = _col(code)
    is_int = F.coalesce(code.rlike(_INTEGER_SHAPE), F.lit(False))
    numeric = F.when(is_int, code.try_cast("decimal(38,0)"))
    return F.struct(is_int.alias("is_integer"), numeric.alias("number"), code.alias("text"))
