"""Jobs of the hourly climate network, each taking ``(spark, data_dir)``.

``data_dir`` holds ``hourly_station_lines`` and ``hourly_obs_lines``; the
nearest-station job also reads the daily network's ``station_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import sqltext as q
from frostline.operators import forecast, frost
from frostline.operators.spatial import nearest_station
from frostline.plans import climate as climate_sql
from frostline.session import output_root, shared_dir
from frostline.sources.ghcnd import parse_stations
from frostline.sources.hourly import dropped_hourly_lines, parse_hourly_obs, parse_hourly_stations
from frostline.sources.tables import read_raw, write_table

# Name fragment the station search uses when no terms are given.
DEFAULT_TERMS = ("kempten",)
DEFAULT_YEAR = 2024


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_hourly_stations(read_raw(spark, data_dir, "hourly_station_lines"))


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_hourly_obs(read_raw(spark, data_dir, "hourly_obs_lines"))


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.daily_frost_flags(_obs(spark, data_dir))


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.yearly_frost_days(_flags(spark, data_dir))


# ---------------------------------------------------------------------------
# Loads

def ingest_hourly_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station descriptions and write the ``hourly_stations`` table."""
    return write_table(_stations(spark, data_dir),
                       f"{output_root(spark, data_dir)}/hourly_stations")


def _write_obs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "hourly_obs_lines")
    write_table(dropped_hourly_lines(raw), f"{root}/hourly_obs_quarantine")
    return write_table(parse_hourly_obs(raw), f"{root}/hourly_obs")


def ingest_hourly_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product files; writes ``hourly_obs`` and the dropped lines."""
    return _write_obs(spark, data_dir, output_root(spark, data_dir))


def load_hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``hourly_stations`` and ``hourly_obs``; report rows and latest date."""
    root = output_root(spark, data_dir)
    stations = ingest_hourly_stations(spark, data_dir)
    obs = _write_obs(spark, data_dir, root)
    stations.createOrReplaceTempView("hourly_stations")
    obs.createOrReplaceTempView("hourly_obs")
    a = stations.agg(F.lit("hourly_stations").alias("table_name"), F.count("*").alias("rows"),
                     F.max("to_date").alias("max_date"))
    b = obs.agg(F.lit("hourly_obs").alias("table_name"), F.count("*").alias("rows"),
                F.max("date").alias("max_date"))
    return a.unionByName(b)


# ---------------------------------------------------------------------------
# Analytics

def hourly_daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.hourly_daily_temperature_stats(_obs(spark, data_dir))


def daily_frost_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(spark, data_dir)


def yearly_frost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _yearly(spark, data_dir)


def first_last_frost(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.first_last_frost(_flags(spark, data_dir))


def frost_season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.frost_season_length(_flags(spark, data_dir))


def frost_day_histogram(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return frost.frost_day_histogram(_yearly(spark, data_dir), year)


def station_search(spark: SparkSession, data_dir: str,
                   terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    return frost.station_search(_stations(spark, data_dir), terms)


def frost_rolling_means(spark: SparkSession, data_dir: str,
                        terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    found = frost.station_search(_stations(spark, data_dir), terms)
    return frost.frost_rolling_means(_yearly(spark, data_dir), found)


def elevation_frost_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.elevation_frost_corr(_yearly(spark, data_dir), _stations(spark, data_dir))


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.station_locations(_stations(spark, data_dir))


def station_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.station_duration(_stations(spark, data_dir))


def frost_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return frost.frost_days_regression(_yearly(spark, data_dir), _stations(spark, data_dir))


def frost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of frost for every day of the latest year, learned from the years
    before.

    Writes the model (``frost_model``) and its mean squared error beside that
    of a constant forecast (``frost_forecast_error``).
    """
    shared_dir(spark)
    root = output_root(spark, data_dir)
    targets = forecast.forecast_targets(hourly_daily_temperature_stats(spark, data_dir)).checkpoint()
    latest = targets.agg(F.max("year")).first()[0]
    model = write_table(forecast.learn_frost_model(targets.where(F.col("year") < latest)),
                        f"{root}/frost_model")
    result = forecast.forecast_frost(targets.where(F.col("year") == latest), model)
    error = lambda c: F.avg((F.col(c) - F.col("frost")) ** 2)
    write_table(result.agg(F.count("*").alias("days"), error("probability").alias("model_error"),
                           error("share").alias("constant_error")), f"{root}/frost_forecast_error")
    return result.select("station_id", "date", "frost", "probability")


def nearest_daily_station(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = _stations(spark, data_dir)
    daily = parse_stations(read_raw(spark, data_dir, "station_lines"))
    return nearest_station(hourly, daily, ["station_id"], out_id="daily_station_id")


def frost_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                 terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """The whole frost analysis in one run.

    Daily flags are written once and every later part reads them: yearly
    counts, the histogram for ``year``, rolling means of the stations found
    by ``terms`` and the elevation correlation, each written as a table
    under ``frost_report/``. Returns one row per part with its row count.
    """
    root = f"{output_root(spark, data_dir)}/frost_report"
    stations = _stations(spark, data_dir)
    flags = write_table(frost.daily_frost_flags(_obs(spark, data_dir)), f"{root}/daily_flags")
    yearly = write_table(frost.yearly_frost_days(flags), f"{root}/yearly_frost_days")
    parts = {
        "daily_flags": flags,
        "yearly_frost_days": yearly,
        "histogram": write_table(frost.frost_day_histogram(yearly, year), f"{root}/histogram"),
        "rolling_means": write_table(
            frost.frost_rolling_means(yearly, frost.station_search(stations, terms)),
            f"{root}/rolling_means"),
        "elevation_corr": write_table(frost.elevation_frost_corr(yearly, stations),
                                      f"{root}/elevation_corr"),
    }
    out = None
    for name, df in parts.items():
        row = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("part"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what the jobs return.

HOURLY_STATIONS_SQL = f"""
SELECT * FROM (
  SELECT {q.as_int(q.cut('line', 0, 6))} AS station_id,
         {q.as_date8(q.cut('line', 6, 15))} AS from_date,
         {q.as_date8(q.cut('line', 15, 24))} AS to_date,
         {q.as_double(q.cut('line', 24, 40))} AS elevation,
         {q.as_double(q.cut('line', 40, 53))} AS latitude,
         {q.as_double(q.cut('line', 53, 61))} AS longitude,
         {q.nullif_empty(q.blanks(q.cut('line', 61, 142)))} AS name,
         {q.nullif_empty(q.blanks(q.cut('line', 142)))} AS state
  FROM hourly_station_lines WHERE line_no > 2 AND line <> '')
WHERE station_id IS NOT NULL
"""

_HOURLY_FIELDS = f"""
f AS (SELECT file_name, line_no, line,
             list_transform(string_split(line, ';'), lambda x: {q.strip_ascii_space('x')}) AS fs
      FROM hourly_obs_lines),
p AS (SELECT *, {q.as_int('fs[1]', trim=False)} AS station_id,
             CASE WHEN regexp_full_match(fs[2], '[0-9]{{10}}')
                  THEN CAST(try_strptime(substr(fs[2], 1, 8), '%Y%m%d') AS DATE) END AS date,
             CASE WHEN regexp_full_match(fs[2], '[0-9]{{10}}')
                  AND CAST(substr(fs[2], 9, 2) AS INTEGER) BETWEEN 0 AND 23
                  THEN CAST(substr(fs[2], 9, 2) AS INTEGER) END AS hour,
             {q.as_int('fs[3]', trim=False)} AS quality,
             {q.as_double('fs[4]', trim=False)} AS temperature,
             {q.as_double('fs[5]', trim=False)} AS humidity,
             upper(fs[1]) = 'STATIONS_ID' AS is_header,
             {q.strip_ascii_space('line')} = '' AS is_empty
      FROM f)
"""

HOURLY_OBS_SQL = f"""
WITH {_HOURLY_FIELDS}
SELECT station_id, date, hour, year(date) AS year, quality, temperature, humidity
FROM p WHERE NOT is_header AND NOT is_empty AND len(fs) >= 5
  AND station_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
"""

LOAD_HOURLY_ARCHIVE_SQL = f"""
SELECT 'hourly_stations' AS table_name, count(*) AS rows, max(to_date) AS max_date
FROM ({HOURLY_STATIONS_SQL})
UNION ALL
SELECT 'hourly_obs', count(*), max(date) FROM ({HOURLY_OBS_SQL})
"""

HOURLY_DAILY_TEMPERATURE_STATS_SQL = f"""
SELECT station_id, date, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       CAST(avg(CAST(temperature AS DECIMAL(38, 10))) AS DOUBLE) AS mean_temperature
FROM ({HOURLY_OBS_SQL}) WHERE temperature IS NOT NULL AND temperature <> -999
GROUP BY station_id, date
"""

DAILY_FROST_FLAGS_SQL = f"""
SELECT station_id, date, year(date) AS year, max(temperature) AS max_temperature,
       CASE WHEN max(temperature) < 0 THEN 1 ELSE 0 END AS frost
FROM ({HOURLY_OBS_SQL}) GROUP BY station_id, date
"""

YEARLY_FROST_DAYS_SQL = f"""
SELECT station_id, year, CAST(sum(frost) AS BIGINT) AS frost_days
FROM ({DAILY_FROST_FLAGS_SQL}) GROUP BY station_id, year
"""

FIRST_LAST_FROST_SQL = f"""
SELECT station_id, year, min(date) AS first_frost, max(date) AS last_frost,
       count(*) AS frost_days
FROM ({DAILY_FROST_FLAGS_SQL}) WHERE frost = 1 GROUP BY station_id, year
"""

FROST_DAY_HISTOGRAM_SQL = f"""
SELECT frost_days, count(*) AS stations FROM ({YEARLY_FROST_DAYS_SQL})
WHERE year = {DEFAULT_YEAR} GROUP BY frost_days
"""

_SEARCH = " OR ".join(f"contains(lower(name), lower('{t}'))" for t in DEFAULT_TERMS)

STATION_SEARCH_SQL = f"""
SELECT DISTINCT station_id, name FROM ({HOURLY_STATIONS_SQL})
WHERE name IS NOT NULL AND ({_SEARCH})
"""

FROST_ROLLING_MEANS_SQL = f"""
SELECT station_id, year, frost_days,
       avg(frost_days) OVER (PARTITION BY station_id ORDER BY year
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS mean_5,
       avg(frost_days) OVER (PARTITION BY station_id ORDER BY year
                             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_20
FROM ({YEARLY_FROST_DAYS_SQL})
WHERE station_id IN (SELECT station_id FROM ({STATION_SEARCH_SQL}))
"""

ELEVATION_FROST_CORR_SQL = f"""
SELECT year, corr FROM (
  SELECT y.year, {q.pearson('s.elevation', 'y.frost_days')} AS corr
  FROM ({YEARLY_FROST_DAYS_SQL}) y JOIN ({HOURLY_STATIONS_SQL}) s USING (station_id)
  WHERE s.elevation IS NOT NULL GROUP BY y.year)
WHERE corr IS NOT NULL
"""

STATION_LOCATIONS_SQL = f"""
SELECT DISTINCT station_id, longitude, latitude FROM ({HOURLY_STATIONS_SQL})
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

STATION_DURATION_SQL = f"""
SELECT station_id, year(to_date) - year(from_date) AS duration,
       (greatest(year(to_date) - year(from_date), 0) + 1) * 6 AS weight
FROM ({HOURLY_STATIONS_SQL}) WHERE from_date IS NOT NULL AND to_date IS NOT NULL
"""

NEAREST_DAILY_STATION_SQL = f"""
WITH h AS (SELECT DISTINCT station_id, latitude, longitude FROM ({HOURLY_STATIONS_SQL})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
     d AS (SELECT DISTINCT station_id, latitude, longitude FROM ({climate_sql.STATIONS_SQL})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
     pairs AS (
       SELECT h.station_id, h.latitude, h.longitude, d.station_id AS daily_station_id,
              {q.haversine_km('h.latitude', 'h.longitude', 'd.latitude', 'd.longitude')} AS distance_km
       FROM h, d)
SELECT station_id, latitude, longitude, daily_station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, latitude, longitude
                               ORDER BY distance_km, daily_station_id) AS r FROM pairs)
WHERE r = 1
"""
