"""Jobs that compare stations with those around them, each taking
``(spark, data_dir)``, and the SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import sqltext as q
from frostline.operators import neighbours
from frostline.operators.daily import TMAX
from frostline.plans.climate import DAILY_TMAX_ANOMALY_SQL, STATIONS_SQL
from frostline.sources.ghcnd import parse_daily_obs, parse_stations
from frostline.sources.tables import read_raw


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (parse_daily_obs(read_raw(spark, data_dir, "dly_lines"), elements=[TMAX]),
            parse_stations(read_raw(spark, data_dir, "station_lines")))


def temperature_grid(spark: SparkSession, data_dir: str, step: int = 5, max_km: float = 500) -> DataFrame:
    """Daily temperatures on a regular grid, for maps and model comparison."""
    return neighbours.temperature_grid(*_inputs(spark, data_dir), step, max_km)


def correlated_stations(spark: SparkSession, data_dir: str, max_km: float = 1000, min_days: int = 365,
                        k: int = 5) -> DataFrame:
    """The stations nearby whose daily temperatures vary most alike."""
    return neighbours.correlated_stations(*_inputs(spark, data_dir), max_km, min_days, k)


def station_breaks(spark: SparkSession, data_dir: str, min_days: int = 180, min_statistic: float = 10) -> DataFrame:
    """Dates at which a station shifts against its neighbours."""
    return neighbours.station_breaks(*_inputs(spark, data_dir), min_days=min_days, min_statistic=min_statistic)


_PLACES_SQL = f"""
SELECT station_id, place.la AS latitude, place.lo AS longitude FROM (
  SELECT station_id, min({{'la': latitude, 'lo': longitude}}) AS place FROM ({STATIONS_SQL})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id)
"""

TEMPERATURE_GRID_SQL = f"""
WITH g AS (SELECT -87.5 + 5 * y.i AS latitude, -177.5 + 5 * x.i AS longitude FROM range(36) y(i), range(72) x(i)),
w AS (SELECT g.latitude, g.longitude, station_id,
             1 - {q.haversine_km('g.latitude', 'g.longitude', 'p.latitude', 'p.longitude')} / 500 AS weight
      FROM g, ({_PLACES_SQL}) p)
SELECT CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, date, count(*) AS stations,
       sum(weight * tmax) / sum(weight) AS tmax, sum(weight * anomaly) / sum(weight) AS anomaly
FROM w JOIN ({DAILY_TMAX_ANOMALY_SQL}) a USING (station_id) WHERE weight > 0 GROUP BY 1, 2, 3
"""

CORRELATED_STATIONS_SQL = f"""
WITH a AS MATERIALIZED ({DAILY_TMAX_ANOMALY_SQL}),
p AS ({_PLACES_SQL}),
n AS (SELECT x.station_id, y.station_id AS reference_id,
             {q.haversine_km('x.latitude', 'x.longitude', 'y.latitude', 'y.longitude')} AS distance_km
      FROM p x JOIN p y ON x.station_id <> y.station_id),
c AS (SELECT n.station_id, reference_id, count(*) AS days, any_value(distance_km) AS distance_km,
             {q.pearson('x.anomaly', 'y.anomaly')} AS correlation
      FROM n JOIN a x ON x.station_id = n.station_id JOIN a y ON y.station_id = reference_id AND y.date = x.date
      WHERE distance_km <= 1000 GROUP BY n.station_id, reference_id HAVING count(*) >= 365)
SELECT station_id, reference_id, days, distance_km, correlation FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY round(correlation, 6) DESC, reference_id) AS k
  FROM c WHERE correlation IS NOT NULL)
WHERE k <= 5
"""
