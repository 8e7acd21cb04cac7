"""Jobs over receiver logs (``adsb_lines``) and track files (``track_lines``),
each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import sqltext as q
from frostline.operators import aviation as av
from frostline.session import output_root
from frostline.sources.adsb import (
    adsb_fields, parse_adsb_messages, parse_track_points, quarantined_adsb_lines, valid_messages)
from frostline.sources.tables import read_raw, write_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "adsb_lines")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adsb_messages(_raw(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_track_points(read_raw(spark, data_dir, "track_lines"))


def ingest_adsb_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log lines into message fields; lines giving no message are
    written to ``adsb_quarantine``."""
    raw = _raw(spark, data_dir)
    write_table(quarantined_adsb_lines(raw), f"{output_root(spark, data_dir)}/adsb_quarantine")
    return parse_adsb_messages(raw)


def filter_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(_messages(spark, data_dir))


def distinct_aircraft_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.distinct_aircraft_per_hour(_messages(spark, data_dir))


def distinct_aircraft_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.distinct_aircraft_per_day(_messages(spark, data_dir))


def approx_distinct_aircraft_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.approx_distinct_aircraft_per_hour(_messages(spark, data_dir))


def receiver_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.receiver_hourly_coverage(_messages(spark, data_dir))


def top_aircraft_by_messages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return av.top_aircraft_by_messages(_messages(spark, data_dir), n)


def aircraft_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.aircraft_flight_sessions(_messages(spark, data_dir))


def aircraft_hourly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.aircraft_hourly_positions(_messages(spark, data_dir))


def adsb_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return av.adsb_quality_report(adsb_fields(raw), parse_adsb_messages(raw))


def ingest_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def entity_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.entity_tracks(_points(spark, data_dir))


def track_length_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.track_length_km(_points(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what the jobs return.

_F = "fs"
_MSG_FIELDS = f"""
f AS (SELECT file_name, line_no, line,
             list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                            lambda x: {q.strip_ascii_space('x')}) AS fs
      FROM adsb_lines),
d AS (SELECT *, regexp_extract({_F}[7], '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 1) AS dy,
             regexp_extract({_F}[7], '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 2) AS dm,
             regexp_extract({_F}[7], '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 3) AS dd,
             CASE WHEN contains({_F}[8], ':') THEN split_part({_F}[8], ':', 1)
                  ELSE substr({_F}[8], 1, 2) END AS hh,
             regexp_extract({_F}[8], '^([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}\\.[0-9]{{3}})$', 1) AS lh,
             regexp_extract({_F}[8], '^([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}\\.[0-9]{{3}})$', 2) AS lm,
             regexp_extract({_F}[8], '^([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}\\.[0-9]{{3}})$', 3) AS ls,
             regexp_extract({_F}[8], '^([0-9]{{2}})([0-9]{{2}})$', 1) AS sh,
             regexp_extract({_F}[8], '^([0-9]{{2}})([0-9]{{2}})$', 2) AS sm
      FROM f WHERE len({_F}) >= 8 AND {_F}[1] = 'MSG'),
m AS (SELECT *,
        CASE WHEN dy <> '' AND CAST(dm AS INTEGER) BETWEEN 1 AND 12 AND CAST(dd AS INTEGER) >= 1
              AND CAST(dd AS INTEGER) <= day(last_day(make_date(CAST(dy AS INTEGER), CAST(dm AS INTEGER), 1)))
             THEN make_date(CAST(dy AS INTEGER), CAST(dm AS INTEGER), CAST(dd AS INTEGER)) END AS msg_date,
        CASE WHEN regexp_full_match(hh, '[0-9]+') AND TRY_CAST(hh AS INTEGER) BETWEEN 0 AND 23
             THEN TRY_CAST(hh AS INTEGER) END AS msg_hour,
        CASE WHEN lh <> '' THEN CAST(lh AS INTEGER) WHEN sh <> '' THEN CAST(sh AS INTEGER) END AS th,
        CASE WHEN lh <> '' THEN CAST(lm AS INTEGER) WHEN sh <> '' THEN CAST(sm AS INTEGER) END AS tm,
        CASE WHEN lh <> '' THEN CAST(ls AS DOUBLE) WHEN sh <> '' THEN 0.0 END AS ts
      FROM d),
parsed AS (SELECT file_name, line_no, {_F}[2] AS msg_type, NULLIF({_F}[5], '') AS aircraft, msg_date,
        msg_hour,
        CASE WHEN msg_date IS NOT NULL AND th BETWEEN 0 AND 23 AND tm BETWEEN 0 AND 59
                  AND ts >= 0 AND ts < 60
             THEN CAST(msg_date AS TIMESTAMP) + to_hours(th) + to_minutes(tm)
                  + to_microseconds(CAST(round(ts * 1000000) AS BIGINT)) END AS msg_time,
        {q.as_double(_F + '[15]', trim=False)} AS latitude,
        {q.as_double(_F + '[16]', trim=False)} AS longitude, NULLIF({_F}[11], '') AS callsign,
        {q.as_int(_F + '[12]', trim=False)} AS altitude,
        {_F}[2] = '3' AND coalesce({_F}[22], '') IN ('', '0') AS in_air
      FROM m),
msgs AS (SELECT * EXCLUDE (callsign, altitude, in_air) FROM parsed)
"""

ADSB_MESSAGES_SQL = f"WITH {_MSG_FIELDS} SELECT * FROM msgs"

# With callsign, altitude and in_air.
FLIGHT_MESSAGES_SQL = f"WITH {_MSG_FIELDS} SELECT * FROM parsed"

VALID_MESSAGES_SQL = f"""
WITH {_MSG_FIELDS}
SELECT * FROM msgs WHERE msg_type IN ('2', '3') AND aircraft IS NOT NULL
"""

DISTINCT_AIRCRAFT_PER_HOUR_SQL = f"""
SELECT CAST(msg_date AS TIMESTAMP) + to_hours(msg_hour) AS slot, count(DISTINCT aircraft) AS aircraft
FROM ({VALID_MESSAGES_SQL}) WHERE msg_date IS NOT NULL AND msg_hour IS NOT NULL
GROUP BY 1
"""

DISTINCT_AIRCRAFT_PER_DAY_SQL = f"""
SELECT msg_date AS day, count(DISTINCT aircraft) AS aircraft
FROM ({VALID_MESSAGES_SQL}) WHERE msg_date IS NOT NULL GROUP BY msg_date
"""

TOP_AIRCRAFT_BY_MESSAGES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, aircraft) AS rank, aircraft,
         count(*) AS messages
  FROM ({VALID_MESSAGES_SQL}) GROUP BY aircraft)
WHERE rank <= 20
"""

AIRCRAFT_FLIGHT_SESSIONS_SQL = f"""
WITH t AS (SELECT aircraft, msg_time FROM ({ADSB_MESSAGES_SQL})
           WHERE aircraft IS NOT NULL AND msg_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(msg_time) OVER w IS NULL
                       OR msg_time - lag(msg_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY aircraft ORDER BY msg_time)),
n AS (SELECT *, sum(s) OVER (PARTITION BY aircraft ORDER BY msg_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT aircraft, min(msg_time) AS session_start, max(msg_time) AS session_end,
       count(*) AS messages
FROM n GROUP BY aircraft, sid
"""

AIRCRAFT_HOURLY_POSITIONS_SQL = f"""
SELECT aircraft, CAST(msg_date AS TIMESTAMP) + to_hours(msg_hour) AS slot, count(*) AS positions,
       CAST(avg(CAST(latitude AS DECIMAL(38, 10))) AS DOUBLE) AS mean_latitude,
       CAST(avg(CAST(longitude AS DECIMAL(38, 10))) AS DOUBLE) AS mean_longitude
FROM ({ADSB_MESSAGES_SQL})
WHERE msg_type = '3' AND aircraft IS NOT NULL AND msg_date IS NOT NULL AND msg_hour IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY aircraft, 2
"""

ADSB_QUALITY_REPORT_SQL = f"""
WITH msg AS ({ADSB_MESSAGES_SQL}),
lines AS (SELECT file_name, count(*) AS lines,
                 sum(CASE WHEN len(string_split(regexp_replace(line, '\\r$', ''), ',')) < 8
                          THEN 1 ELSE 0 END) AS short_lines
          FROM adsb_lines GROUP BY file_name),
rep AS (SELECT file_name, sum(k - 1) AS repeated
        FROM (SELECT file_name, line, count(*) AS k FROM adsb_lines GROUP BY file_name, line)
        GROUP BY file_name),
late AS (SELECT file_name, sum(CASE WHEN msg_time < mx THEN 1 ELSE 0 END) AS late
         FROM (SELECT file_name, msg_time,
                      max(msg_time) OVER (PARTITION BY file_name ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM msg)
         GROUP BY file_name),
mc AS (SELECT file_name, count(*) AS messages,
              sum(CASE WHEN msg_date IS NULL THEN 1 ELSE 0 END) AS bad_dates,
              sum(CASE WHEN aircraft IS NULL THEN 1 ELSE 0 END) AS no_aircraft
       FROM msg GROUP BY file_name)
SELECT l.file_name, l.lines, CAST(l.short_lines AS BIGINT) AS short_lines,
       coalesce(mc.messages, 0) AS messages, CAST(coalesce(mc.bad_dates, 0) AS BIGINT) AS bad_dates,
       CAST(coalesce(mc.no_aircraft, 0) AS BIGINT) AS no_aircraft,
       CAST(coalesce(rep.repeated, 0) AS BIGINT) AS repeated,
       CAST(coalesce(late.late, 0) AS BIGINT) AS late
FROM lines l LEFT JOIN mc USING (file_name) LEFT JOIN rep USING (file_name)
LEFT JOIN late USING (file_name)
"""

TRACK_POINTS_SQL = f"""
WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN contains(line, ',')
              THEN list_transform(string_split(line, ','), lambda x: {q.strip_ascii_space('x')})
              ELSE regexp_split_to_array({q.strip_ws('line')}, '{q.WS_CLASS}+') END AS fs
  FROM track_lines)
SELECT file_name, line_no, fs[1] AS aircraft, CAST(fs[5] AS DOUBLE) AS latitude,
       CAST(fs[6] AS DOUBLE) AS longitude
FROM f WHERE len(fs) >= 6 AND regexp_full_match(fs[5], '{q.DOUBLE_RE}')
  AND regexp_full_match(fs[6], '{q.DOUBLE_RE}')
"""

TRACK_LENGTH_KM_SQL = f"""
WITH p AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
           FROM ({TRACK_POINTS_SQL}) WINDOW w AS (PARTITION BY aircraft ORDER BY file_name, line_no))
SELECT aircraft, count(*) AS points,
       coalesce(sum({q.haversine_km('plat', 'plon', 'latitude', 'longitude')}), 0.0) AS length_km
FROM p GROUP BY aircraft
"""
