"""Jobs on flights, each taking ``(spark, data_dir)``, and the SQL that states
what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import sqltext as q
from frostline.operators import flights, tracks
from frostline.plans.aviation import FLIGHT_MESSAGES_SQL
from frostline.plans.hourly import HOURLY_OBS_SQL, HOURLY_STATIONS_SQL
from frostline.session import output_root, shared_dir
from frostline.sources.adsb import parse_adsb_messages, parse_track_points
from frostline.sources.hourly import parse_hourly_obs, parse_hourly_stations
from frostline.sources.tables import read_raw, write_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adsb_messages(read_raw(spark, data_dir, "adsb_lines"), flight_fields=True)


def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per flight: callsign, times, ends, altitude and distance."""
    return flights.flight_log(_messages(spark, data_dir))


def aircraft_encounters(spark: SparkSession, data_dir: str, max_km: float = 10, max_feet: int = 1000,
                        max_seconds: int = 60) -> DataFrame:
    """Flights that came close to each other in the air."""
    return flights.aircraft_encounters(_messages(spark, data_dir), max_km, max_feet, max_seconds)


def flight_weather(spark: SparkSession, data_dir: str, max_km: float = 100, max_hours: int = 12) -> DataFrame:
    """The temperature near every position report."""
    return flights.flight_weather(
        parse_adsb_messages(read_raw(spark, data_dir, "adsb_lines")),
        parse_hourly_stations(read_raw(spark, data_dir, "hourly_station_lines")),
        parse_hourly_obs(read_raw(spark, data_dir, "hourly_obs_lines")), max_km, max_hours)


def clean_aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plausible position per aircraft and time.

    Writes the tables ``aircraft_positions`` and ``aircraft_positions_rejected``;
    the latter holds the rejected reports with their reason.
    """
    shared_dir(spark)
    checked = flights.check_positions(parse_adsb_messages(read_raw(spark, data_dir, "adsb_lines"))).checkpoint()
    root = output_root(spark, data_dir)
    write_table(checked.where("reason IS NOT NULL"), f"{root}/aircraft_positions_rejected")
    clean = checked.where("reason IS NULL").select("aircraft", "msg_time", "latitude", "longitude").distinct()
    return write_table(clean, f"{root}/aircraft_positions")


def track_clusters(spark: SparkSession, data_dir: str, max_km: float = 5, min_aircraft: int = 3) -> DataFrame:
    """Areas where the tracks of several aircraft bunch together.

    Writes the table ``track_cluster_points``, every busy place with its cluster.
    """
    points = parse_track_points(read_raw(spark, data_dir, "track_lines"))
    busy = write_table(tracks.busy_places(points, max_km, min_aircraft),
                       f"{output_root(spark, data_dir)}/track_cluster_points")
    return tracks.cluster_extents(busy)


CLEAN_AIRCRAFT_POSITIONS_SQL = f"""
WITH p AS (SELECT DISTINCT upper(aircraft) AS aircraft, msg_time, latitude, longitude FROM ({FLIGHT_MESSAGES_SQL})
      WHERE msg_type = '3' AND aircraft IS NOT NULL AND msg_time IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
s AS (SELECT aircraft, msg_time, any_value(latitude) AS latitude, any_value(longitude) AS longitude
      FROM p GROUP BY aircraft, msg_time HAVING count(*) = 1),
d AS (SELECT *, {q.haversine_km('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')}
                > 2 + 1200 * epoch_us(msg_time - lag(msg_time) OVER w) / 3600000000 AS far
      FROM s WINDOW w AS (PARTITION BY aircraft ORDER BY msg_time)),
j AS (SELECT *, far AND lead(far) OVER (PARTITION BY aircraft ORDER BY msg_time) AS jump FROM d)
SELECT aircraft, msg_time, latitude, longitude FROM j WHERE jump IS NOT true
"""

FLIGHT_LOG_SQL = f"""
WITH t AS (SELECT *, coalesce(in_air AND latitude IS NOT NULL AND longitude IS NOT NULL, false) AS placed,
             msg_time - lag(msg_time) OVER (PARTITION BY aircraft ORDER BY msg_time) > INTERVAL 30 MINUTE AS pause
      FROM ({FLIGHT_MESSAGES_SQL}) WHERE aircraft IS NOT NULL AND msg_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY aircraft ORDER BY msg_time) AS session FROM t),
c AS (SELECT aircraft, session, callsign, row_number() OVER (PARTITION BY aircraft, session
                                                            ORDER BY count(*) DESC, callsign) AS k
      FROM s WHERE callsign IS NOT NULL GROUP BY aircraft, session, callsign),
d AS (SELECT *, lag(latitude) OVER w AS la, lag(longitude) OVER w AS lo,
             row_number() OVER w AS i, count(*) OVER (PARTITION BY aircraft, session) AS n
      FROM s WHERE placed WINDOW w AS (PARTITION BY aircraft, session ORDER BY msg_time, file_name, line_no)),
f AS (SELECT aircraft, session, max(altitude) AS max_altitude, count(*) AS positions,
             max(CASE WHEN i = 1 THEN latitude END) AS first_latitude,
             max(CASE WHEN i = 1 THEN longitude END) AS first_longitude,
             max(CASE WHEN i = n THEN latitude END) AS last_latitude,
             max(CASE WHEN i = n THEN longitude END) AS last_longitude,
             coalesce(sum({q.haversine_km('la', 'lo', 'latitude', 'longitude')}), 0.0) AS distance_km
      FROM d GROUP BY aircraft, session),
e AS (SELECT aircraft, session, min(msg_time) AS session_start, max(msg_time) AS session_end
      FROM s GROUP BY aircraft, session)
SELECT aircraft, session_start, session_end, callsign, max_altitude, positions, first_latitude, first_longitude,
       last_latitude, last_longitude, distance_km
FROM f JOIN e USING (aircraft, session) LEFT JOIN (SELECT * FROM c WHERE k = 1) USING (aircraft, session)
"""

AIRCRAFT_ENCOUNTERS_SQL = f"""
WITH p AS MATERIALIZED (SELECT DISTINCT upper(aircraft) AS aircraft, msg_time, latitude, longitude, altitude FROM ({FLIGHT_MESSAGES_SQL})
      WHERE in_air AND aircraft IS NOT NULL AND msg_time IS NOT NULL AND altitude IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT a.aircraft AS aircraft_a, b.aircraft AS aircraft_b, least(a.msg_time, b.msg_time) AS t,
             {q.haversine_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS km
      FROM p a JOIN p b ON b.msg_time BETWEEN a.msg_time - INTERVAL 60 SECOND AND a.msg_time + INTERVAL 60 SECOND
        AND a.aircraft < b.aircraft AND abs(a.altitude - b.altitude) <= 1000),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY t) > INTERVAL 30 MINUTE AS pause
      FROM c WHERE km <= 10),
s AS (SELECT *, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY t) AS s FROM g)
SELECT aircraft_a, aircraft_b, min(t) AS encounter_start, max(t) AS encounter_end, count(*) AS contacts,
       min(km) AS min_distance_km
FROM s GROUP BY aircraft_a, aircraft_b, s
"""

FLIGHT_WEATHER_SQL = f"""
WITH p AS (SELECT DISTINCT file_name, line_no, aircraft, msg_time, latitude, longitude FROM ({FLIGHT_MESSAGES_SQL})
      WHERE msg_type = '3' AND aircraft IS NOT NULL AND msg_time IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
h AS (SELECT station_id, min({{'la': latitude, 'lo': longitude}}) AS place FROM ({HOURLY_STATIONS_SQL})
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id),
o AS MATERIALIZED (SELECT station_id, CAST(date AS TIMESTAMP) + to_hours(hour) AS reading_time, max(temperature) AS temperature
      FROM ({HOURLY_OBS_SQL}) WHERE temperature <> -999 GROUP BY ALL),
n AS (SELECT p.*, station_id, {q.haversine_km('latitude', 'longitude', 'place.la', 'place.lo')} AS distance_km FROM p, h),
r AS (SELECT n.*, reading_time, temperature,
             row_number() OVER (PARTITION BY file_name, line_no ORDER BY distance_km, station_id, reading_time DESC) AS k
      FROM n JOIN o USING (station_id)
      WHERE distance_km <= 100 AND reading_time BETWEEN msg_time - INTERVAL 12 HOUR AND msg_time)
SELECT file_name, line_no, p.aircraft, p.msg_time, station_id, distance_km, reading_time, temperature
FROM p LEFT JOIN (SELECT * FROM r WHERE k = 1) USING (file_name, line_no)
"""
