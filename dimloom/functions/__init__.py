"""Column expressions: parsing, normalising and comparing values, all JVM-side."""

from dimloom.functions.parsing import (
    integer_code_sort_key,
    is_integer_code,
    normalise_code,
    parse_timestamp,
    strip_blanks,
)
from dimloom.functions.windows import (
    LoadWindow,
    delta_window,
    full_window,
    ntz_literal,
)
