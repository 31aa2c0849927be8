"""Text cleaning and parsing expressions.

All of these build Catalyst expressions from built-in functions, so they stay
inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Same set as a regular-expression class (Java and RE2 syntax).
WHITESPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# An ISO date, optionally followed by a time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# A search token: a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or only whitespace."""
    t = utrim(c)
    return t.isNull() | (t == F.lit(""))


def parse_number(c: str | Column) -> Column:
    """Parse a plain decimal number; anything else (decimal comma, words) is null."""
    t = utrim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' into a zone-less timestamp; invalid is null."""
    t = utrim(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("timestamp_ntz"))


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, floored (negative when end precedes start)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def slug(c: str | Column) -> Column:
    """Upper-case and replace each run of whitespace with one underscore."""
    return F.regexp_replace(F.upper(_col(c)), WHITESPACE_CLASS + "+", "_")


def tokens(c: str | Column) -> Column:
    """Lower-cased letter/digit tokens of a text, in order (repeats kept)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def base_name(c: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(c), "/", -1)


def is_top_level_csv(path: str | Column) -> Column:
    """A path without folders whose name ends in '.csv' in any letter case."""
    p = _col(path)
    return (~p.contains("/")) & F.lower(p).endswith(".csv")
