"""Parsers for the daily climate network: countries, stations, inventory and
daily observation files.

All layouts are fixed width; ``[a:b]`` below is 0-based and end-exclusive.

* country list:  code ``[0:2]``, name ``[2:]``
* station list:  id ``[0:11]`` (country ``[0:2]``, network ``[2:3]``),
  latitude ``[12:20]``, longitude ``[21:30]``, elevation ``[31:37]``,
  name ``[41:71]``; elevation -999.9 means unknown
* inventory:     id, latitude, longitude as above, element ``[31:35]``,
  first year ``[36:40]``, last year ``[41:45]``
* daily file:    id ``[0:11]``, year ``[11:15]``, month ``[15:17]``,
  element ``[17:21]``, then 31 day slots of 8 characters whose value is at
  ``[21+8i:26+8i]``; -9999 marks a missing value

Parsing is pure column arithmetic, so Spark parses each line where it is
read, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.parsing import (
    as_double, as_int, blank_to_null, cut, drop_trailing_cr, trim_blanks)

# Value marking a missing day in the daily files.
MISSING_VALUE = -9999
# Elevation marking an unknown station height in the station list.
UNKNOWN_ELEVATION = -999.9
# Shortest well-formed daily line: 21 header characters and 31 slots of 8.
DAILY_LINE_LENGTH = 269
DAYS_PER_LINE = 31


def parse_countries(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct ``(country_code, country_name)`` of non-empty lines."""
    raw = F.col(line)
    return (lines.where(F.length(raw) >= 2)
            .select(cut(raw, 0, 2).alias("country_code"),
                    trim_blanks(cut(raw, 2)).alias("country_name"))
            .distinct())


def parse_stations(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per distinct non-empty station line."""
    raw = F.col(line)
    elevation = as_double(cut("_l", 31, 37))
    return (lines.where(raw != "").select(raw.alias("_l")).distinct()
            .select(cut("_l", 0, 11).alias("station_id"),
                    cut("_l", 0, 2).alias("country_code"),
                    cut("_l", 2, 3).alias("network_code"),
                    as_double(cut("_l", 12, 20)).alias("latitude"),
                    as_double(cut("_l", 21, 30)).alias("longitude"),
                    F.when(elevation != F.lit(UNKNOWN_ELEVATION), elevation).alias("elevation"),
                    blank_to_null(trim_blanks(cut("_l", 41, 71))).alias("name")))


def parse_inventory(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per distinct non-empty inventory line."""
    raw = F.col(line)
    return (lines.where(raw != "").select(raw.alias("_l")).distinct()
            .select(trim_blanks(cut("_l", 0, 11)).alias("station_id"),
                    trim_blanks(cut("_l", 0, 2)).alias("country_code"),
                    trim_blanks(cut("_l", 2, 3)).alias("network_code"),
                    as_double(cut("_l", 12, 20)).alias("latitude"),
                    as_double(cut("_l", 21, 30)).alias("longitude"),
                    trim_blanks(cut("_l", 31, 35)).alias("element"),
                    as_int(cut("_l", 36, 40)).alias("first_year"),
                    as_int(cut("_l", 41, 45)).alias("last_year")))


def station_names(stations: DataFrame) -> DataFrame:
    """Distinct ``(station_id, station_name)`` with the normalised name.

    Name-based analyses pool every station whose upper-cased, trimmed name is
    the same; stations without a name take no part.
    """
    return (stations.where(F.col("name").isNotNull())
            .select("station_id", F.upper(trim_blanks("name")).alias("station_name"))
            .distinct())


# ---------------------------------------------------------------------------
# Daily observation files

# One day slot: a 5-character value followed by 3 flag characters.
_SLOT = r"(?s)(.{5}).{3}"
# The 31 values joined by '|' must each be an integer once blanks are trimmed.
_ALL_SLOTS_INTEGER = r"^( *[+-]?[0-9]+ *\|){31}$"
_SLOT_AREA = DAYS_PER_LINE * 8


def _slot_area(line: Column) -> Column:
    return F.substring(line, 22, _SLOT_AREA)


def _classified(raw: DataFrame, line: str, file_name: str | None) -> DataFrame:
    """Non-empty lines (one trailing CR dropped) with ``well_formed``.

    The slot test is a single pattern over the 31 values joined by '|', so
    a line is checked with two regular-expression passes and no per-slot
    function calls.
    """
    keep = [F.col(file_name)] if file_name else []
    staged = (raw.select(*keep, drop_trailing_cr(F.col(line)).alias("line"))
              .where(F.col("line") != ""))
    joined = F.regexp_replace(_slot_area(F.col("line")), _SLOT, "$1|")
    month = as_int(cut("line", 15, 17))
    well_formed = ((F.length("line") >= DAILY_LINE_LENGTH)
                   & as_int(cut("line", 11, 15)).isNotNull()
                   & month.between(1, 12) & joined.rlike(_ALL_SLOTS_INTEGER))
    return staged.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))


def _month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


OBS_COLUMNS = ["station_id", "country_code", "network_code", "year", "month", "day",
               "date", "element", "value"]


def parse_daily_obs(raw: DataFrame, elements: Sequence[str] | None = None,
                    line: str = "line", file_name: str | None = "file_name",
                    quality: bool = False, with_file: bool = False) -> DataFrame:
    """One row per station, day and element of every well-formed line.

    Restricting ``elements`` drops other lines before their slots are
    unpacked. Repeated lines give repeated rows; slots holding -9999 or lying past the month's end
    give none. ``quality`` adds quality_flag, a blank for values not in doubt;
    ``with_file`` adds the line's file_name.
    """
    lines = _classified(raw, line, file_name).where("well_formed")
    origin = [file_name] if with_file else []
    header = lines.select(
        cut("line", 0, 11).alias("station_id"), cut("line", 0, 2).alias("country_code"),
        cut("line", 2, 3).alias("network_code"), as_int(cut("line", 11, 15)).alias("year"),
        as_int(cut("line", 15, 17)).alias("month"), cut("line", 17, 21).alias("element"),
        "line", *origin)
    if elements is not None:
        header = header.where(F.col("element").isin(list(elements)))
    slots = F.regexp_extract_all(_slot_area(F.col("line")), F.lit(_SLOT), 0 if quality else 1)
    days = header.select("station_id", "country_code", "network_code", "year", "month",
                         "element", *origin, F.posexplode(slots).alias("pos", "raw_value"))
    first = _month_start(F.col("year"), F.col("month"))
    text = F.trim(F.substring("raw_value", 1, 5) if quality else "raw_value")
    flag = [F.substring("raw_value", 7, 1).alias("quality_flag")] if quality else []
    return (days.where((text != str(MISSING_VALUE))
                       & (F.col("pos") < F.dayofmonth(F.last_day(first))))
            .select("station_id", "country_code", "network_code", "year", "month",
                    (F.col("pos") + 1).alias("day"), F.date_add(first, F.col("pos")).alias("date"),
                    "element", text.try_cast("int").alias("value"), *flag, *origin))


def malformed_daily_lines(raw: DataFrame, line: str = "line",
                          file_name: str = "file_name") -> DataFrame:
    """Non-empty lines that are not well formed, with their file name."""
    return (_classified(raw, line, file_name)
            .where(~F.col("well_formed")).select(file_name, "line"))
