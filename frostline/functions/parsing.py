"""Column expressions for reading fixed-width and delimited text.

Every parser in ``frostline.sources`` is built from these, so that parsing
stays inside Spark's generated code instead of Python functions. Numbers are
validated with a pattern before the cast, which makes "is this a number"
mean the same thing in every parser: optional sign, digits, optional
fraction and exponent for decimals; no blanks inside, no words like NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-string patterns for the accepted number spellings.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE8_PATTERN = r"^[0-9]{8}\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(line, start: int, end: int | None = None) -> Column:
    """Characters ``[start:end]`` (0-based, end-exclusive) of a string.

    A line shorter than ``end`` yields what is there, possibly ''.
    """
    line = col_of(line)
    if end is None:
        return F.substring(line, start + 1, 1 << 30)
    return F.substring(line, start + 1, end - start)


def trim_blanks(c) -> Column:
    """Remove ASCII blanks (U+0020) at both ends."""
    return F.trim(col_of(c))


def trim_space(c) -> Column:
    """Remove ASCII whitespace (blank, tab, CR, LF, VT, FF) at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def drop_trailing_cr(c) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def as_int(c, trim: bool = True) -> Column:
    """Integer value of a string, NULL when it is not an integer or overflows."""
    c = col_of(c)
    if trim:
        c = trim_blanks(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def as_double(c, trim: bool = True) -> Column:
    """Decimal value of a string, NULL when blank or not a number."""
    c = col_of(c)
    if trim:
        c = trim_blanks(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def as_date8(c) -> Column:
    """``yyyyMMdd`` to a date; NULL when blank or not a calendar date."""
    c = trim_blanks(col_of(c))
    return F.when(c.rlike(DATE8_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def parsed_once(df: DataFrame) -> DataFrame:
    """Emit ``df``'s columns through a generator so they are computed once.

    Catalyst moves filters below projections by substituting each column's
    defining expression, so a filter on a parsed field would re-run the
    whole line parser for every reference. Filters and projections never
    cross a generator, so the parsed values are produced once per row and
    later steps read them as plain columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
