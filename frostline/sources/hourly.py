"""Parsers for the hourly climate network: station descriptions and
semicolon-separated hourly product files.

Station description files start with a header line and a line of dashes,
then one fixed-width station per line: id ``[0:6]``, from date ``[6:15]``,
to date ``[15:24]`` (``yyyyMMdd``), elevation ``[24:40]``, latitude
``[40:53]``, longitude ``[53:61]``, name ``[61:142]``, state ``[142:]``.

Product files hold ``STATIONS_ID;MESS_DATUM;QN_9;TT_TU;RF_TU;eor`` rows,
padded with blanks, each file with its own header line. ``MESS_DATUM`` is
``yyyyMMddHH``. The value -999 marks a missing reading and is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.parsing import (
    as_date8, as_double, as_int, blank_to_null, cut, parsed_once, trim_blanks)

# Code used in the product files for a missing temperature or humidity.
MISSING_READING = -999.0
HEADER_FIELD = "STATIONS_ID"
HEADER_LINES = 2


def parse_hourly_stations(lines: DataFrame, line: str = "line",
                          line_no: str = "line_no") -> DataFrame:
    """One row per station line; the first two lines of each file are headers."""
    raw = F.col(line)
    station_id = as_int(cut(raw, 0, 6))
    return (lines.where((F.col(line_no) > HEADER_LINES) & (raw != ""))
            .select(station_id.alias("station_id"),
                    as_date8(cut(raw, 6, 15)).alias("from_date"),
                    as_date8(cut(raw, 15, 24)).alias("to_date"),
                    as_double(cut(raw, 24, 40)).alias("elevation"),
                    as_double(cut(raw, 40, 53)).alias("latitude"),
                    as_double(cut(raw, 53, 61)).alias("longitude"),
                    blank_to_null(trim_blanks(cut(raw, 61, 142))).alias("name"),
                    blank_to_null(trim_blanks(cut(raw, 142))).alias("state"))
            .where(F.col("station_id").isNotNull()))


# Characters Python's str.strip() removes from ASCII text.
_ASCII_SPACE = " \t\n\r\x0b\x0c"


def hourly_obs_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Classify product lines and parse the fields of the data lines.

    Adds ``kind``: 'header', 'empty', 'data' or 'dropped' (fewer than five
    fields, or an invalid station id or timestamp), plus the parsed fields.
    Each field is trimmed once and parsed once.
    """
    keep = [c for c in raw.columns]
    fields = F.split(F.col(line), ";", -1)

    def f(i: int):
        return F.trim(F.get(F.col("_f"), i), F.lit(_ASCII_SPACE))

    step1 = raw.withColumn("_f", fields).select(
        *keep, F.size("_f").alias("_n"), f(0).alias("_id"), f(1).alias("_ts"),
        f(2).alias("_q"), f(3).alias("_t"), f(4).alias("_h"))
    stamp_ok = F.col("_ts").rlike(r"^[0-9]{10}\z")
    hour = F.substring("_ts", 9, 2).try_cast("int")
    step2 = step1.select(
        *keep, "_n", "_id",
        as_int(F.col("_id"), trim=False).alias("station_id"),
        F.when(stamp_ok, F.try_to_date(F.substring("_ts", 1, 8), "yyyyMMdd")).alias("date"),
        F.when(stamp_ok & hour.between(0, 23), hour).alias("hour"),
        as_int(F.col("_q"), trim=False).alias("quality"),
        as_double(F.col("_t"), trim=False).alias("temperature"),
        as_double(F.col("_h"), trim=False).alias("humidity"))
    kind = (F.when(F.upper("_id") == HEADER_FIELD, "header")
            .when(F.trim(F.col(line), F.lit(_ASCII_SPACE)) == "", "empty")
            .when((F.col("_n") >= 5) & F.col("station_id").isNotNull()
                  & F.col("date").isNotNull() & F.col("hour").isNotNull(), "data")
            .otherwise("dropped"))
    return parsed_once(step2.select(
        *keep, "station_id", "date", "hour", F.year("date").alias("year"),
        "quality", "temperature", "humidity", kind.alias("kind")))


HOURLY_OBS_COLUMNS = ["station_id", "date", "hour", "year", "quality", "temperature",
                      "humidity"]


def parse_hourly_obs(raw: DataFrame, line: str = "line") -> DataFrame:
    """Typed hourly observations of all data lines; repeated lines repeat."""
    return (hourly_obs_lines(raw, line=line).where(F.col("kind") == "data")
            .select(*HOURLY_OBS_COLUMNS))


def dropped_hourly_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are neither header, empty nor valid data, with their origin."""
    keep = [c for c in ("file_name", "line_no") if c in raw.columns]
    return (hourly_obs_lines(raw, line=line).where(F.col("kind") == "dropped")
            .select(*keep, line))
