"""Jobs of the daily climate network, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables ``country_lines``, ``station_lines``,
``inventory_lines`` and ``dly_lines`` (``<data_dir>/<name>.parquet``). Jobs
that load tables write them under ``frostline.session.output_root``, which
lies in the session's shared checkpoint folder; every job returns a
DataFrame and leaves collecting to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import sqltext as q
from frostline.operators import daily, stations as st
from frostline.session import output_root
from frostline.sources import sinks
from frostline.sources.ghcnd import (
    malformed_daily_lines, parse_countries, parse_daily_obs, parse_inventory, parse_stations,
    station_names)
from frostline.sources.tables import read_raw, write_table

# Station the name lookup uses when no name is given.
DEFAULT_STATION_NAME = "KEMPTEN"
# Country the country listing uses when no code is given.
DEFAULT_COUNTRY = "GM"


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_countries(read_raw(spark, data_dir, "country_lines"))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stations(read_raw(spark, data_dir, "station_lines"))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_inventory(read_raw(spark, data_dir, "inventory_lines"))


def _daily_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "dly_lines")


def _obs(spark: SparkSession, data_dir: str, elements=None) -> DataFrame:
    return parse_daily_obs(_daily_raw(spark, data_dir), elements=elements)


def _named(spark: SparkSession, data_dir: str, elements) -> DataFrame:
    names = station_names(_stations(spark, data_dir))
    return daily.with_station_names(_obs(spark, data_dir, elements), names)


# ---------------------------------------------------------------------------
# Loads

def ingest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country list and write the ``countries`` table."""
    return write_table(_countries(spark, data_dir), f"{output_root(spark, data_dir)}/countries")


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station list and write the ``stations`` table."""
    return write_table(_stations(spark, data_dir), f"{output_root(spark, data_dir)}/stations")


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inventory and write the ``inventory`` table."""
    return write_table(_inventory(spark, data_dir), f"{output_root(spark, data_dir)}/inventory")


def _write_daily(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    raw = _daily_raw(spark, data_dir)
    write_table(malformed_daily_lines(raw), f"{root}/daily_obs_quarantine")
    return write_table(parse_daily_obs(raw), f"{root}/daily_obs")


def ingest_daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily files into one row per station, day and element.

    Writes the ``daily_obs`` table and, next to it, the malformed non-empty
    lines with their file names (``daily_obs_quarantine``).
    """
    return _write_daily(spark, data_dir, output_root(spark, data_dir))


def load_climate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load countries, stations, inventory and daily observations in one run.

    Each table is replaced and registered as a temporary view of the same
    name. Returns ``(table_name, rows)`` counted from the written files.
    """
    root = output_root(spark, data_dir)
    tables = {
        "countries": ingest_countries(spark, data_dir),
        "stations": ingest_stations(spark, data_dir),
        "inventory": ingest_inventory(spark, data_dir),
        "daily_obs": _write_daily(spark, data_dir, root),
    }
    counts = None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        row = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, characters and parsed records of the daily files.

    Two global aggregates with partial aggregation in every task: one over
    the raw lines, one over the parsed records.
    """
    raw = _daily_raw(spark, data_dir)
    a = raw.agg(F.count_distinct("file_name").alias("files"), F.count("*").alias("lines"),
                F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("characters"))
    b = parse_daily_obs(raw).agg(F.count("*").alias("records"))
    return a.join(b)


def append_station_batches(spark: SparkSession, data_dir: str, batch_size: int = 500,
                           table_dir: str | None = None) -> DataFrame:
    """Append the observations of all listed stations batch by batch.

    Resumable: running it again with the same ``table_dir`` continues after
    the last recorded batch and never writes a batch twice.
    """
    table_dir = table_dir or f"{output_root(spark, data_dir)}/station_batches"
    return sinks.append_station_batches(
        spark, _stations(spark, data_dir).select("station_id"), _daily_raw(spark, data_dir),
        lambda raw: parse_daily_obs(raw), table_dir, batch_size=batch_size)


def write_station_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations clustered by station, sorted by element and date."""
    return sinks.write_station_sorted(_obs(spark, data_dir),
                                      f"{output_root(spark, data_dir)}/daily_obs_by_station")


def upsert_daily_obs(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all daily files into the keyed observation table.

    Malformed lines go to ``daily_obs_quarantine``. Merging the same files
    again leaves the table as it is.
    """
    root = output_root(spark, data_dir)
    raw = _daily_raw(spark, data_dir)
    write_table(malformed_daily_lines(raw), f"{root}/daily_obs_quarantine")
    return sinks.upsert_daily_obs(spark, parse_daily_obs(raw), table_dir or f"{root}/daily_obs_keyed")


# ---------------------------------------------------------------------------
# Station list

def stations_sorted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_sorted_by_name(_stations(spark, data_dir))


def stations_in_country(spark: SparkSession, data_dir: str,
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    return st.stations_in_country(_stations(spark, data_dir), country)


def stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_per_country(_stations(spark, data_dir), _countries(spark, data_dir))


def station_by_name(spark: SparkSession, data_dir: str,
                    name: str = DEFAULT_STATION_NAME) -> DataFrame:
    return st.station_by_name(_stations(spark, data_dir), name)


def station_country_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_country_orphans(_stations(spark, data_dir), _countries(spark, data_dir))


def stations_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_missing_files(_stations(spark, data_dir), _daily_raw(spark, data_dir))


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.duplicate_station_names(_stations(spark, data_dir))


def country_element_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.country_element_grid(_countries(spark, data_dir), _inventory(spark, data_dir))


def inventory_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.inventory_coverage_check(_inventory(spark, data_dir), _obs(spark, data_dir))


# ---------------------------------------------------------------------------
# Daily analytics

def daily_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_temperature_series(_named(spark, data_dir, [daily.TMAX, daily.TMIN]))


def yearly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.yearly_precipitation(_named(spark, data_dir, [daily.PRCP]))


def day_of_year_tmax_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.day_of_year_tmax_mean(_named(spark, data_dir, [daily.TMAX]))


def day_of_year_tmax_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.day_of_year_tmax_smoothed(day_of_year_tmax_mean(spark, data_dir))


def yearly_mean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.yearly_mean_temperatures(_named(spark, data_dir, [daily.TMAX, daily.TMIN]))


def yearly_tmax_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.yearly_tmax_trend(_named(spark, data_dir, [daily.TMAX]))


def yearly_tmin_tmax_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.yearly_tmin_tmax_corr(daily_temperature_series(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.monthly_climatology(_obs(spark, data_dir, [daily.TMAX, daily.TMIN, daily.PRCP]))


def daily_tmax_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_tmax_anomaly(_obs(spark, data_dir, [daily.TMAX]))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.heat_spells(_obs(spark, data_dir, [daily.TMAX]))


def precip_top_days(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return daily.precip_top_days(_obs(spark, data_dir, [daily.PRCP]), n)


def approx_tmax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.approx_tmax_quantiles(_obs(spark, data_dir, [daily.TMAX]))


def tmax_trend_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.tmax_trend_per_station(_obs(spark, data_dir, [daily.TMAX]))


def station_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    from frostline.operators.spatial import station_kmeans as kmeans
    return kmeans(_stations(spark, data_dir), k=k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what the jobs return.

COUNTRIES_SQL = f"""
SELECT DISTINCT {q.cut('line', 0, 2)} AS country_code, {q.blanks(q.cut('line', 2))} AS country_name
FROM country_lines WHERE length(line) >= 2
"""

_ELEV = q.as_double(q.cut("line", 31, 37))
STATIONS_SQL = f"""
SELECT {q.cut('line', 0, 11)} AS station_id, {q.cut('line', 0, 2)} AS country_code,
       {q.cut('line', 2, 3)} AS network_code,
       {q.as_double(q.cut('line', 12, 20))} AS latitude,
       {q.as_double(q.cut('line', 21, 30))} AS longitude,
       CASE WHEN {_ELEV} <> -999.9 THEN {_ELEV} END AS elevation,
       {q.nullif_empty(q.blanks(q.cut('line', 41, 71)))} AS name
FROM (SELECT DISTINCT line FROM station_lines WHERE line <> '')
"""

INVENTORY_SQL = f"""
SELECT {q.blanks(q.cut('line', 0, 11))} AS station_id, {q.blanks(q.cut('line', 0, 2))} AS country_code,
       {q.blanks(q.cut('line', 2, 3))} AS network_code,
       {q.as_double(q.cut('line', 12, 20))} AS latitude,
       {q.as_double(q.cut('line', 21, 30))} AS longitude,
       {q.blanks(q.cut('line', 31, 35))} AS element,
       {q.as_int(q.cut('line', 36, 40))} AS first_year,
       {q.as_int(q.cut('line', 41, 45))} AS last_year
FROM (SELECT DISTINCT line FROM inventory_lines WHERE line <> '')
"""

DAILY_LINES_SQL = rf"""
lines AS (
  SELECT row_number() OVER () AS lid, file_name, regexp_replace(line, '\r$', '') AS line
  FROM dly_lines),
slots AS (
  SELECT lid, i, trim(substr(line, 22 + 8 * i, 5), ' ') AS s FROM lines, range(0, 31) t(i)
  WHERE line <> ''),
good AS (
  SELECT l.lid, l.line, {q.as_int(q.cut('l.line', 11, 15))} AS year,
         {q.as_int(q.cut('l.line', 15, 17))} AS month
  FROM lines l JOIN (
    SELECT lid FROM slots GROUP BY lid
    HAVING bool_and(s = '-9999' OR regexp_full_match(s, '{q.INT_RE}'))) ok USING (lid)
  WHERE length(l.line) >= 269 AND {q.as_int(q.cut('l.line', 11, 15))} IS NOT NULL
    AND {q.as_int(q.cut('l.line', 15, 17))} BETWEEN 1 AND 12)
"""

DAILY_OBS_SQL = f"""
WITH {DAILY_LINES_SQL}
SELECT substr(g.line, 1, 11) AS station_id, substr(g.line, 1, 2) AS country_code,
       substr(g.line, 3, 1) AS network_code, g.year, g.month, s.i + 1 AS day,
       CAST(make_date(g.year, g.month, 1) + CAST(s.i AS INTEGER) AS DATE) AS date,
       substr(g.line, 18, 4) AS element, CAST(s.s AS INTEGER) AS value
FROM good g JOIN slots s USING (lid)
WHERE s.s <> '-9999' AND s.i < day(last_day(make_date(g.year, g.month, 1)))
"""

INGEST_PROFILE_SQL = f"""
SELECT (SELECT count(DISTINCT file_name) FROM dly_lines) AS files,
       (SELECT count(*) FROM dly_lines) AS lines,
       (SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) FROM dly_lines) AS characters,
       (SELECT count(*) FROM ({DAILY_OBS_SQL})) AS records
"""

LOAD_CLIMATE_ARCHIVE_SQL = f"""
SELECT 'countries' AS table_name, count(*) AS rows FROM ({COUNTRIES_SQL})
UNION ALL SELECT 'stations', count(*) FROM ({STATIONS_SQL})
UNION ALL SELECT 'inventory', count(*) FROM ({INVENTORY_SQL})
UNION ALL SELECT 'daily_obs', count(*) FROM ({DAILY_OBS_SQL})
"""

APPEND_STATION_BATCHES_SQL = f"""
SELECT * FROM ({DAILY_OBS_SQL}) o
WHERE o.station_id IN (SELECT station_id FROM ({STATIONS_SQL}))
  AND EXISTS (SELECT 1 FROM dly_lines d
              WHERE d.file_name LIKE '%' || o.station_id || '.dly')
"""

UPSERT_DAILY_OBS_SQL = f"""
SELECT station_id, date, element, max(value) AS value, max(country_code) AS country_code,
       max(network_code) AS network_code
FROM ({DAILY_OBS_SQL}) GROUP BY station_id, date, element
"""

STATIONS_SORTED_BY_NAME_SQL = f"""
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, station_id, latitude NULLS LAST,
                          longitude NULLS LAST, elevation NULLS LAST) AS position,
       station_id, name, country_code, latitude, longitude, elevation
FROM ({STATIONS_SQL})
"""

STATIONS_IN_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, station_id, latitude NULLS LAST,
                          longitude NULLS LAST, elevation NULLS LAST) AS position,
       station_id, name, latitude, longitude, elevation
FROM ({STATIONS_SQL}) WHERE country_code = '{DEFAULT_COUNTRY}'
"""

STATIONS_PER_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY count(DISTINCT s.station_id) DESC, c.country_code,
                          c.country_name) AS rank,
       c.country_code, c.country_name, count(DISTINCT s.station_id) AS stations
FROM ({STATIONS_SQL}) s JOIN ({COUNTRIES_SQL}) c USING (country_code)
GROUP BY c.country_code, c.country_name
"""

STATION_BY_NAME_SQL = f"""
SELECT station_id, name, latitude, longitude, elevation FROM ({STATIONS_SQL})
WHERE upper(trim(name, ' ')) = upper(trim('{DEFAULT_STATION_NAME}', ' '))
"""

STATION_COUNTRY_ORPHANS_SQL = f"""
SELECT DISTINCT station_id, country_code FROM ({STATIONS_SQL})
WHERE country_code NOT IN (SELECT country_code FROM ({COUNTRIES_SQL}))
"""

STATIONS_MISSING_FILES_SQL = f"""
SELECT station_id, min(name) AS name FROM ({STATIONS_SQL})
WHERE station_id || '.dly' NOT IN (
  SELECT DISTINCT regexp_extract(file_name, '[^/]*$') FROM dly_lines)
GROUP BY station_id
"""

DUPLICATE_STATION_NAMES_SQL = f"""
SELECT station_name, count(*) AS stations, list_sort(list(station_id)) AS station_ids
FROM (SELECT DISTINCT upper(trim(name, ' ')) AS station_name, station_id
      FROM ({STATIONS_SQL}) WHERE name IS NOT NULL)
GROUP BY station_name HAVING count(*) >= 2
"""

COUNTRY_ELEMENT_GRID_SQL = f"""
WITH c AS (SELECT DISTINCT country_code FROM ({COUNTRIES_SQL})),
     e AS (SELECT DISTINCT element FROM ({INVENTORY_SQL}) WHERE element IS NOT NULL),
     i AS (SELECT DISTINCT country_code, element, station_id FROM ({INVENTORY_SQL}))
SELECT c.country_code, e.element,
       (SELECT count(*) FROM i WHERE i.country_code = c.country_code
                                 AND i.element = e.element) AS stations
FROM c, e
"""

INVENTORY_COVERAGE_CHECK_SQL = f"""
WITH o AS (SELECT station_id, element, min(year) AS observed_first, max(year) AS observed_last
           FROM ({DAILY_OBS_SQL}) GROUP BY station_id, element)
SELECT DISTINCT i.station_id, i.element, i.first_year, i.last_year,
       o.observed_first, o.observed_last,
       coalesce(o.observed_first = i.first_year AND o.observed_last = i.last_year, false) AS matches
FROM ({INVENTORY_SQL}) i LEFT JOIN o ON o.station_id = i.station_id AND o.element = i.element
"""

_NAMED = f"""
named AS (
  SELECT o.*, n.station_name FROM ({DAILY_OBS_SQL}) o JOIN (
    SELECT DISTINCT station_id, upper(trim(name, ' ')) AS station_name
    FROM ({STATIONS_SQL}) WHERE name IS NOT NULL) n USING (station_id))
"""

DAILY_TEMPERATURE_SERIES_SQL = f"""
WITH {_NAMED}
SELECT station_name, date, dayofyear(date) AS day_of_year,
       max(value) FILTER (WHERE element = 'TMAX') / 10 AS tmax,
       max(value) FILTER (WHERE element = 'TMIN') / 10 AS tmin
FROM named WHERE element IN ('TMAX', 'TMIN') GROUP BY station_name, date
"""

YEARLY_PRECIPITATION_SQL = f"""
WITH {_NAMED}
SELECT station_name, year(date) AS year, sum(value) / 10 AS precipitation
FROM named WHERE element = 'PRCP' GROUP BY station_name, year(date)
"""

DAY_OF_YEAR_TMAX_MEAN_SQL = f"""
WITH {_NAMED}
SELECT station_name, dayofyear(date) AS day_of_year, avg(value) / 10 AS mean_tmax
FROM named WHERE element = 'TMAX' GROUP BY station_name, dayofyear(date)
"""

DAY_OF_YEAR_TMAX_SMOOTHED_SQL = f"""
SELECT *, avg(mean_tmax) OVER (PARTITION BY station_name ORDER BY day_of_year
                              ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS smoothed
FROM ({DAY_OF_YEAR_TMAX_MEAN_SQL})
"""

YEARLY_MEAN_TEMPERATURES_SQL = f"""
WITH {_NAMED}
SELECT station_name, year(date) AS year,
       avg(value) FILTER (WHERE element = 'TMAX') / 10 AS mean_tmax,
       avg(value) FILTER (WHERE element = 'TMIN') / 10 AS mean_tmin
FROM named WHERE element IN ('TMAX', 'TMIN') GROUP BY station_name, year(date)
"""

YEARLY_TMAX_TREND_SQL = f"""
WITH {_NAMED},
y AS (SELECT station_name, year(date) AS year, avg(value) / 10 AS mean_tmax
      FROM named WHERE element = 'TMAX' GROUP BY station_name, year(date))
SELECT *, avg(mean_tmax) OVER (PARTITION BY station_name ORDER BY year
                              ROWS BETWEEN 9 PRECEDING AND 10 FOLLOWING) AS trend
FROM y
"""

YEARLY_TMIN_TMAX_CORR_SQL = f"""
SELECT station_name, year(date) AS year, {q.pearson('tmin', 'tmax')} AS corr
FROM ({DAILY_TEMPERATURE_SERIES_SQL}) GROUP BY station_name, year(date)
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
WITH m AS (
  SELECT station_id, year, month,
         sum(value) FILTER (WHERE element = 'TMAX') AS tx, count(value) FILTER (WHERE element = 'TMAX') AS txn,
         sum(value) FILTER (WHERE element = 'TMIN') AS tn, count(value) FILTER (WHERE element = 'TMIN') AS tnn,
         sum(value) FILTER (WHERE element = 'PRCP') AS p
  FROM ({DAILY_OBS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'PRCP')
  GROUP BY station_id, year, month)
SELECT station_id, month,
       CASE WHEN sum(txn) > 0 THEN sum(tx) / sum(txn) / 10 END AS mean_tmax,
       CASE WHEN sum(tnn) > 0 THEN sum(tn) / sum(tnn) / 10 END AS mean_tmin,
       avg(p) / 10 AS mean_prcp
FROM m GROUP BY station_id, month
"""

DAILY_TMAX_ANOMALY_SQL = f"""
WITH d AS (SELECT station_id, date, max(value) / 10 AS tmax FROM ({DAILY_OBS_SQL})
           WHERE element = 'TMAX' GROUP BY station_id, date)
SELECT station_id, date, tmax,
       avg(tmax) OVER (PARTITION BY station_id, dayofyear(date)) AS normal,
       tmax - avg(tmax) OVER (PARTITION BY station_id, dayofyear(date)) AS anomaly
FROM d
"""

HEAT_SPELLS_SQL = f"""
WITH d AS (SELECT station_id, date, max(value) AS t FROM ({DAILY_OBS_SQL})
           WHERE element = 'TMAX' GROUP BY station_id, date HAVING max(value) >= 300),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS grp
      FROM d)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(t) / 10 AS max_tmax
FROM r GROUP BY station_id, grp HAVING count(*) >= 3
"""

PRECIP_TOP_DAYS_SQL = f"""
SELECT station_id, rank, date, prcp FROM (
  SELECT station_id, date, prcp,
         CAST(row_number() OVER (PARTITION BY station_id ORDER BY prcp DESC, date) AS INTEGER) AS rank
  FROM (SELECT station_id, date, max(value) / 10 AS prcp FROM ({DAILY_OBS_SQL})
        WHERE element = 'PRCP' GROUP BY station_id, date))
WHERE rank <= 3
"""

TMAX_TREND_PER_STATION_SQL = f"""
WITH y AS (SELECT station_id, year, avg(value) / 10 AS m FROM ({DAILY_OBS_SQL})
           WHERE element = 'TMAX' GROUP BY station_id, year)
SELECT station_id, count(*) AS years,
       CASE WHEN regr_sxx(m, year) > 0 THEN 10 * regr_sxy(m, year) / regr_sxx(m, year) END
         AS slope_per_decade
FROM y GROUP BY station_id
"""
