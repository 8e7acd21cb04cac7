"""Parsers for aircraft receiver logs and track point files.

Receiver logs use the comma-separated BaseStation format: field 0 ``MSG``,
1 message type, 4 aircraft hex id, 6 date ``y/M/d``, 7 time
``HH:mm:ss.SSS`` (some receivers write ``HHmm``), 10 callsign, 11 altitude in
feet, 14 latitude, 15 longitude, 21 whether the aircraft is on the ground.

Track files hold aircraft id, three unused integers, latitude and longitude
per line, separated by commas or by whitespace, decided line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.parsing import (
    DOUBLE_PATTERN, as_double, as_int, blank_to_null, drop_trailing_cr, parsed_once, trim_space)
from frostline.functions.text import ANY_WHITESPACE

MIN_MESSAGE_FIELDS = 8
# Message types of airborne position (3) and surface position (2) reports.
POSITION_TYPES = ["2", "3"]

_DATE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_LONG_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
_SHORT_TIME = r"^[0-9]{4}\z"
# Characters Python's str.strip() removes from ASCII text.
_ASCII_SPACE = " \t\n\r\x0b\x0c"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(_ASCII_SPACE))


def adsb_fields(raw: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (the comma-separated fields, untrimmed) and ``is_message``."""
    fields = F.split(drop_trailing_cr(F.col(line)), ",", -1)
    return (raw.withColumn("fields", fields)
            .withColumn("is_message", (F.size("fields") >= MIN_MESSAGE_FIELDS)
                        & (_strip(F.get(F.col("fields"), 0)) == "MSG")))


MESSAGE_COLUMNS = ["file_name", "line_no", "msg_type", "aircraft", "msg_date", "msg_hour",
                   "msg_time", "latitude", "longitude"]


FLIGHT_COLUMNS = ["callsign", "altitude", "in_air"]


def _parse_messages(staged: DataFrame, keep: list[str], flight_fields: bool) -> DataFrame:
    """Message fields in three steps; each step names what the next one
    reuses, so every field is trimmed and parsed once per line."""
    def f(i: int) -> Column:
        return _strip(F.get(F.col("fields"), i))

    flight = [blank_to_null(f(10)).alias("callsign"), as_int(f(11), trim=False).alias("altitude"),
              ((f(1) == "3") & F.coalesce(f(21), F.lit("")).isin("", "0")).alias("in_air")]
    also = FLIGHT_COLUMNS if flight_fields else []
    step1 = staged.select(*keep, *flight[:len(also)], f(1).alias("msg_type"), f(4).alias("_ac"), f(6).alias("_d"),
                          f(7).alias("_t"), f(14).alias("_lat"), f(15).alias("_lon"))
    d_ok = F.col("_d").rlike(_DATE)
    d_parts = F.split("_d", "/")
    long_ok = F.col("_t").rlike(_LONG_TIME)
    short_ok = F.col("_t").rlike(_SHORT_TIME)
    t_parts = F.split("_t", ":")
    head = F.when(F.col("_t").contains(":"), F.substring_index("_t", ":", 1)).otherwise(
        F.substring("_t", 1, 2))
    step2 = step1.select(
        *keep, *also, "msg_type", blank_to_null(F.col("_ac")).alias("aircraft"),
        F.when(d_ok, d_parts[0].cast("int")).alias("_y"),
        F.when(d_ok, d_parts[1].cast("int")).alias("_m"),
        F.when(d_ok, d_parts[2].cast("int")).alias("_dd"),
        F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int")).alias("_hh"),
        F.when(long_ok, t_parts[0].cast("int")).when(short_ok, F.substring("_t", 1, 2).cast("int"))
        .alias("_th"),
        F.when(long_ok, t_parts[1].cast("int")).when(short_ok, F.substring("_t", 3, 2).cast("int"))
        .alias("_tm"),
        F.when(long_ok, t_parts[2].cast("decimal(16,6)")).when(short_ok, F.lit(0).cast("decimal(16,6)"))
        .alias("_ts"),
        as_double(F.col("_lat"), trim=False).alias("latitude"),
        as_double(F.col("_lon"), trim=False).alias("longitude"))
    day = F.try_make_timestamp_ntz("_y", "_m", "_dd", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    in_range = (F.col("_th").between(0, 23) & F.col("_tm").between(0, 59)
                & (F.col("_ts") < 60))
    step3 = step2.select(
        *keep, "msg_type", "aircraft", day.alias("msg_date"),
        F.when(F.col("_hh").between(0, 23), F.col("_hh")).alias("msg_hour"),
        F.when(in_range, F.try_make_timestamp_ntz("_y", "_m", "_dd", "_th", "_tm", "_ts"))
        .alias("msg_time"),
        "latitude", "longitude", *also)
    return parsed_once(step3)


def parse_adsb_messages(raw: DataFrame, line: str = "line", flight_fields: bool = False) -> DataFrame:
    """One row per message line; other lines give none.

    ``flight_fields`` adds callsign, altitude and in_air, which is true for
    position reports from the air.
    """
    keep = [c for c in ("file_name", "line_no") if c in raw.columns]
    return _parse_messages(adsb_fields(raw, line=line).where("is_message"), keep, flight_fields)


def quarantined_adsb_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """Lines that give no message row, with their origin."""
    keep = [c for c in ("file_name", "line_no") if c in raw.columns]
    return adsb_fields(raw, line=line).where(~F.col("is_message")).select(*keep, line)


def valid_messages(messages: DataFrame) -> DataFrame:
    """Position reports (types 2 and 3) from a known aircraft."""
    return messages.where(F.col("msg_type").isin(POSITION_TYPES)
                          & F.col("aircraft").isNotNull())


def hour_slot(date: Column, hour: Column) -> Column:
    """The start of the hour a message belongs to, as a timestamp without zone."""
    return F.try_make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                    hour, F.lit(0), F.lit(0))


# ---------------------------------------------------------------------------
# Track point files

def parse_track_points(raw: DataFrame, line: str = "line") -> DataFrame:
    """Aircraft positions of all lines with at least six fields and numeric
    latitude (field 4) and longitude (field 5)."""
    text = F.col(line)
    by_comma = F.transform(F.split(text, ",", -1), trim_space)
    by_space = F.split(F.regexp_replace(text, f"^{ANY_WHITESPACE}+|{ANY_WHITESPACE}+$", ""),
                       ANY_WHITESPACE + "+", -1)
    fields = F.when(text.contains(","), by_comma).otherwise(by_space)
    lat, lon = F.get(F.col("_f"), 4), F.get(F.col("_f"), 5)
    keep = [c for c in ("file_name", "line_no") if c in raw.columns]
    return (raw.withColumn("_f", fields)
            .where((F.size("_f") >= 6) & lat.rlike(DOUBLE_PATTERN) & lon.rlike(DOUBLE_PATTERN))
            .select(*keep, F.get(F.col("_f"), 0).alias("aircraft"),
                    lat.try_cast("double").alias("latitude"),
                    lon.try_cast("double").alias("longitude")))
