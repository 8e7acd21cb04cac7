"""Snippets for the DuckDB reference SQL that states what the jobs return.

The reference SQL parses the same raw line tables with the same rules as the
Spark parsers (numbers by pattern, blanks trimmed, ``[a:b]`` slices), so a
job and its SQL can be compared row by row on any input.
"""

from __future__ import annotations

INT_RE = r"[+-]?[0-9]+"
DOUBLE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Python's whitespace (Unicode White_Space plus U+001C..U+001F) as an RE2 class.
WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def cut(col: str, start: int, end: int | None = None) -> str:
    """``col[start:end]`` (0-based, end-exclusive)."""
    if end is None:
        return f"substr({col}, {start + 1})"
    return f"substr({col}, {start + 1}, {end - start})"


def blanks(expr: str) -> str:
    return f"trim({expr}, ' ')"


def as_int(expr: str, trim: bool = True) -> str:
    e = blanks(expr) if trim else expr
    return f"(CASE WHEN regexp_full_match({e}, '{INT_RE}') THEN TRY_CAST({e} AS INTEGER) END)"


def as_double(expr: str, trim: bool = True) -> str:
    e = blanks(expr) if trim else expr
    return f"(CASE WHEN regexp_full_match({e}, '{DOUBLE_RE}') THEN TRY_CAST({e} AS DOUBLE) END)"


def as_date8(expr: str) -> str:
    e = blanks(expr)
    return (f"(CASE WHEN regexp_full_match({e}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({e}, '%Y%m%d') AS DATE) END)")


def strip_ascii_space(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t\n\x0b\x0c\r]+|[ \t\n\x0b\x0c\r]+$', '', 'g')"


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def nullif_empty(expr: str) -> str:
    return f"NULLIF({expr}, '')"


def pearson(x: str, y: str) -> str:
    """Correlation that is NULL for fewer than two pairs or a constant column."""
    return (f"(CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END)")


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6371.0) -> str:
    """Great-circle distance in km; NULL when a coordinate is NULL."""
    root = (f"sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * {radius} * asin(CASE WHEN {root} > 1 THEN 1.0 ELSE {root} END))"
