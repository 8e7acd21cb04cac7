"""Jobs on the completeness and quality of the daily records, each taking
``(spark, data_dir)``, and the SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import records
from frostline.operators.daily import TMAX
from frostline.plans.climate import COUNTRIES_SQL, DAILY_LINES_SQL, DAILY_OBS_SQL, DAILY_TMAX_ANOMALY_SQL, STATIONS_SQL
from frostline.session import output_root, shared_dir
from frostline.sources.ghcnd import parse_countries, parse_daily_obs, parse_stations
from frostline.sources.tables import read_raw, write_table


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days and the longest gap per station and element."""
    return records.station_gaps(parse_daily_obs(read_raw(spark, data_dir, "dly_lines")))


def clean_daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trustworthy value per station, day and element.

    Writes the tables ``daily_obs_clean`` and ``daily_obs_rejected``; the
    latter holds the rejected rows with their reason.
    """
    shared_dir(spark)
    obs = parse_daily_obs(read_raw(spark, data_dir, "dly_lines"), quality=True)
    checked = records.check_observations(obs).checkpoint()
    root = output_root(spark, data_dir)
    write_table(checked.where("reason IS NOT NULL"), f"{root}/daily_obs_rejected")
    clean = checked.where("reason IS NULL").select("station_id", "date", "element", "value").distinct()
    return write_table(clean, f"{root}/daily_obs_clean")


def country_temperature_anomalies(spark: SparkSession, data_dir: str, first_year: int = 1991,
                                  last_year: int = 2020) -> DataFrame:
    """Each country's yearly deviation from its normal temperature."""
    return records.country_temperature_anomalies(
        parse_daily_obs(read_raw(spark, data_dir, "dly_lines"), elements=[TMAX]),
        parse_countries(read_raw(spark, data_dir, "country_lines")), first_year, last_year)


def fill_missing_tmax(spark: SparkSession, data_dir: str, box_degrees: float = 20) -> DataFrame:
    """Estimates of missing daily maxima from stations nearby."""
    return records.fill_missing_tmax(
        parse_daily_obs(read_raw(spark, data_dir, "dly_lines"), elements=[TMAX]),
        parse_stations(read_raw(spark, data_dir, "station_lines")), box_degrees)


STATION_GAP_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT station_id, element, date FROM ({DAILY_OBS_SQL})),
g AS (SELECT *, lag(date) OVER w AS before, date - lag(date) OVER w - 1 AS gap FROM d
      WINDOW w AS (PARTITION BY station_id, element ORDER BY date)),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, element
                                   ORDER BY gap DESC NULLS LAST, date) AS k FROM g)
SELECT station_id, element, min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       CAST(max(CASE WHEN k = 1 AND gap > 0 THEN before + 1 END) AS DATE) AS longest_gap_start
FROM r GROUP BY station_id, element
"""

CLEAN_DAILY_OBS_SQL = f"""
WITH {DAILY_LINES_SQL},
o AS (SELECT substr(g.line, 1, 11) AS station_id, substr(g.line, 18, 4) AS element,
             CAST(make_date(g.year, g.month, 1) + CAST(s.i AS INTEGER) AS DATE) AS date,
             CAST(s.s AS INTEGER) AS value
      FROM good g JOIN slots s USING (lid)
      WHERE s.s <> '-9999' AND s.i < day(last_day(make_date(g.year, g.month, 1)))
        AND substr(g.line, 28 + 8 * s.i, 1) = ' '),
c AS (SELECT station_id, date, element, min(value) AS value FROM o
      GROUP BY station_id, date, element HAVING min(value) = max(value))
SELECT * FROM c WHERE element NOT IN ('TMIN', 'TMAX') OR NOT EXISTS (
  SELECT 1 FROM c lo JOIN c hi USING (station_id, date)
  WHERE lo.element = 'TMIN' AND hi.element = 'TMAX' AND lo.value > hi.value
    AND station_id = c.station_id AND date = c.date)
"""

COUNTRY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH d AS (SELECT station_id, date, max(value) / 10 AS tmax FROM ({DAILY_OBS_SQL})
           WHERE element = 'TMAX' GROUP BY station_id, date),
m AS (SELECT station_id, year(date) AS year, month(date) AS month, avg(tmax) AS mean
      FROM d GROUP BY ALL),
n AS (SELECT station_id, month, avg(mean) AS normal FROM m
      WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL),
c AS (SELECT country_code, min(country_name) AS country_name FROM ({COUNTRIES_SQL}) GROUP BY 1)
SELECT left(station_id, 2) AS country_code, year, any_value(country_name) AS country_name,
       count(DISTINCT station_id) AS stations, avg(mean - normal) AS anomaly
FROM m JOIN n USING (station_id, month) LEFT JOIN c ON c.country_code = left(station_id, 2)
GROUP BY 1, 2
"""

FILL_MISSING_TMAX_SQL = f"""
WITH a AS MATERIALIZED ({DAILY_TMAX_ANOMALY_SQL}),
p AS (SELECT station_id, floor(place.la / 20) AS y, floor(place.lo / 20) AS x FROM (
        SELECT station_id, min({{'la': latitude, 'lo': longitude}}) AS place FROM ({STATIONS_SQL})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id)),
s AS (SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM a GROUP BY station_id),
m AS (SELECT * FROM s ANTI JOIN a USING (station_id, date)),
n AS (SELECT DISTINCT station_id, dayofyear(date) AS day, normal FROM a),
b AS (SELECT y, x, date, count(*) AS n, avg(anomaly) AS mean FROM a JOIN p USING (station_id) GROUP BY ALL)
SELECT m.station_id, m.date, n.normal, coalesce(b.n, 0) AS neighbours, n.normal + b.mean AS estimate
FROM m LEFT JOIN n ON n.station_id = m.station_id AND n.day = dayofyear(m.date)
LEFT JOIN p ON p.station_id = m.station_id
LEFT JOIN b ON b.y = p.y AND b.x = p.x AND b.date = m.date
"""
