"""Scalar parsers and cell predicates (``Column -> Column``).

Every function here is a plain Spark SQL expression, so it stays inside
whole-stage code generation.  Cells that cannot be read become SQL ``NULL``;
NaN and infinities never leave these functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A plain decimal: optional sign, optionally digits and a point, then digits.
PLAIN_DECIMAL_PATTERN = r"^[-+]?(\d*\.)?\d+$"
# A category code made of ASCII letters and underscores only.
CODE_PATTERN = r"^[A-Za-z_]+$"
# Duration text such as '22 Years and 1 Months'.
DURATION_PATTERN = r"(\d+) Years and (\d+) Months"

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(x: Column) -> Column:
    """``x`` unless it is NaN or infinite (NaN compares above infinity)."""
    return F.when(F.abs(x) < F.lit(INF), x)


# Characters a decimal number (DECIMAL_PATTERN) may contain.
_DECIMAL_CHARS = "0123456789+-.eE \t\n\r\f\x0b"
_PLAIN_CHARS = "0123456789+-."
_CODE_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_"


def only_chars(c: Column, chars: str) -> Column:
    """True when every character of ``c`` is one of ``chars``."""
    return F.translate(c, chars, "") == F.lit("")


def decimal_or_null(c: Column | str) -> Column:
    """Spark's cast of text that has only decimal-number characters; may
    still be infinite (see ``read_number``)."""
    c = _col(c)
    return F.when(only_chars(c, _DECIMAL_CHARS), c.try_cast("double"))


def read_number(c: Column | str) -> Column:
    """Read text as a double when it is a decimal number (DECIMAL_PATTERN).

    Spark's cast trims surrounding white space and rejects malformed text,
    but also accepts hexadecimal floats, type suffixes and the words NaN
    and Infinity.  Allowing no letter but the exponent mark leaves exactly
    the decimal syntax, checked without a regular expression.  Overflowing
    exponents give infinity, which becomes null as well.
    """
    c = _col(c)
    return finite(F.when(only_chars(c, _DECIMAL_CHARS), c.try_cast("double")))


def read_plain_decimal(c: Column | str) -> Column:
    """Read text matching PLAIN_DECIMAL_PATTERN (no exponent, no white
    space, no trailing point) as a double, else null."""
    c = _col(c)
    ok = only_chars(c, _PLAIN_CHARS) & ~c.endswith(".")
    return finite(F.when(ok, c.try_cast("double")))


def is_code(c: Column | str) -> Column:
    """True when ``c`` matches CODE_PATTERN (ASCII letters, underscores)."""
    c = _col(c)
    return only_chars(c, _CODE_CHARS) & (F.length(c) > 0)


def strip_char(c: Column | str, junk: str = "_") -> Column:
    """Delete every occurrence of ``junk``."""
    return F.replace(_col(c), F.lit(junk), F.lit(""))


def parse_dirty_number(c: Column | str, junk: str = "_") -> Column:
    """Remove every ``junk`` character, then read the rest as a decimal."""
    return read_number(strip_char(c, junk))


def to_long(x: Column) -> Column:
    """Truncate a double toward zero; null outside the long range."""
    # As a double the largest long rounds up to 2**63, which the cast would take.
    return F.when(x < F.lit(2.0**63), x.try_cast("long"))


def in_range(x: Column, lo=None, hi=None, lo_open: bool = False, hi_open: bool = False) -> Column:
    """``x`` when it lies within the optional bounds, else null."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((x > F.lit(lo)) if lo_open else (x >= F.lit(lo)))
    if hi is not None:
        cond = cond & ((x < F.lit(hi)) if hi_open else (x <= F.lit(hi)))
    return F.when(cond, x)


def null_sentinels(c: Column | str, tokens) -> Column:
    """Blank exact matches of placeholder tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def null_unless_match(c: Column | str, pattern: str) -> Column:
    """Keep the text only when it matches ``pattern``."""
    c = _col(c)
    return F.when(c.rlike(pattern), c)


def null_if_missing(c: Column, other: Column) -> Column:
    """Blank ``c`` wherever ``other`` is null."""
    return F.when(other.isNotNull(), c)


def map_values(c: Column | str, mapping: dict, value_type: str | None = None) -> Column:
    """Look values up in a literal mapping; unmapped values give null."""
    c = _col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    if value_type is not None:
        out = out.cast(value_type)
    return out


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Split a list written in one string into an array of items."""
    return F.split(_col(c), sep)


def list_length(c: Column | str, sep: str = ", ") -> Column:
    """Number of items, repeats included; a null list counts 0."""
    return F.coalesce(F.size(split_list(c, sep)), F.lit(0)).cast("long")


def strip_prefix(items: Column, prefix: str = "and ") -> Column:
    """Remove a leading ``prefix`` from every item of an array."""
    n = len(prefix)
    return F.transform(items, lambda s: F.when(s.startswith(prefix), F.substring(s, n + 1, 1 << 30)).otherwise(s))


def list_slot_from_end(items: Column, i: int) -> Column:
    """The ``i``-th item counted from the end (1 = last), null if absent."""
    return F.try_element_at(items, F.lit(-i))


def duration_months(c: Column | str) -> Column:
    """``12 * years + months`` of the first 'N Years and M Months' match."""
    c = _col(c)
    words = F.split(F.regexp_extract(c, DURATION_PATTERN, 0), " ")
    years = F.try_element_at(words, F.lit(1)).try_cast("long")
    months = F.try_element_at(words, F.lit(4)).try_cast("long")
    return F.try_add(F.try_multiply(years, F.lit(12).cast("long")), months)
