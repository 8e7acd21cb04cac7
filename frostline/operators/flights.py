"""Flights seen through receiver messages: their log, encounters and weather.

Messages are those of ``frostline.sources.adsb.parse_adsb_messages`` with the
flight fields. One ground transponder can send a third of all messages, so no
step gathers one aircraft's messages in one task. Positions meet others, or
weather stations, through cubes on the unit sphere instead of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import cell, cells_within, chord, haversine_km
from frostline.functions.ordering import previous_row
from frostline.operators.aviation import session_numbers
from frostline.sources.hourly import MISSING_READING


def _on_earth() -> Column:
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def _seconds(time: str) -> Column:
    """Whole seconds since 1970 on the clock of ``time``, whatever the session's zone."""
    return (F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600
            + F.minute(time) * 60 + F.second(time))


def check_positions(messages: DataFrame, slack_km: float = 2, max_km_per_hour: float = 1200) -> DataFrame:
    """Position reports with a known place and time, and the reason to reject each, or NULL.

    invalid: the place is not on earth. conflicting: the aircraft has other places
    at the same time; all of them go. jump: of what is left, both the previous and
    the next place are farther than ``slack_km`` and the greatest speed allow.
    aircraft is upper-cased.
    """
    rows = (messages.where("msg_type = '3' AND aircraft IS NOT NULL AND msg_time IS NOT NULL "
                           "AND latitude IS NOT NULL AND longitude IS NOT NULL")
            .select("file_name", "line_no", F.upper("aircraft").alias("aircraft"), "msg_time", "latitude", "longitude"))
    place = F.struct("latitude", "longitude")
    places = (rows.where(_on_earth()).groupBy("aircraft", "msg_time")
              .agg(F.min(place).alias("place"), (F.min(place) < F.max(place)).alias("conflicting")))
    micros = (_seconds("msg_time") * 1000000
              + (F.expr("extract(SECOND FROM msg_time)") % 1 * 1000000).cast("long")).alias("at")
    track = places.where("NOT conflicting").select(
        "aircraft", "msg_time", "place.latitude", "place.longitude", micros).select(
        "*", (-F.col("at")).alias("back"), F.floor(F.col("at") / 3600000000).alias("hour"),
        (-F.floor(F.col("at") / 3600000000)).alias("back_hour"))
    kept = ["latitude", "longitude", "at"]
    both = previous_row(previous_row(track, ["aircraft"], "hour", ["at"], kept, out="before"),
                        ["aircraft"], "back_hour", ["back"], kept, out="after")

    def too_far(other: str) -> Column:
        hours = F.abs(F.col("at") - F.col(f"{other}.at")) / 3600000000
        return haversine_km(f"{other}.latitude", f"{other}.longitude", "latitude", "longitude") \
            > slack_km + max_km_per_hour * hours

    reasons = places.where("conflicting").select("aircraft", "msg_time", F.lit("conflicting").alias("found")).union(
        both.where(too_far("before") & too_far("after")).select("aircraft", "msg_time", F.lit("jump")))
    return rows.join(reasons, ["aircraft", "msg_time"], "left").select(
        *rows.columns, F.when(~_on_earth(), "invalid").otherwise(F.col("found")).alias("reason"))


def flight_log(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One record per session of an aircraft with at least one position in the air.

    The callsign is the session's most frequent one, on ties the smallest. All
    columns but the distance come from summaries that merge in any order; the
    distance adds up steps between consecutive positions, paired per hour.
    """
    known = messages.where("aircraft IS NOT NULL AND msg_time IS NOT NULL")
    sessions = session_numbers(known.select("aircraft", "msg_time").distinct(), ["aircraft"], gap_minutes)
    placed = F.col("in_air") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    sent = known.withColumn("placed", placed).join(sessions, ["aircraft", "msg_time"])
    flight = ["aircraft", "session"]

    order = ["msg_time", "file_name", "line_no"]
    position = F.when(F.col("placed"), F.struct(*order, "latitude", "longitude"))
    by_sign = sent.groupBy(*flight, "callsign").agg(
        F.count("*").alias("n"), F.min("msg_time").alias("start"), F.max("msg_time").alias("end"),
        F.max(F.when(F.col("placed"), F.col("altitude"))).alias("altitude"),
        F.count_if("placed").alias("positions"), F.min(position).alias("first"), F.max(position).alias("last"))
    sign = F.when(F.col("callsign").isNotNull(), F.struct((-F.col("n")).alias("rarity"), "callsign"))
    summary = by_sign.groupBy(*flight).agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.min(sign).alias("sign"),
        F.max("altitude").alias("max_altitude"), F.sum("positions").alias("positions"),
        F.min("first").alias("first"), F.max("last").alias("last")).where("positions > 0")

    hourly = sent.where("placed").withColumn("hour", F.date_trunc("hour", "msg_time"))
    steps = previous_row(hourly, flight, "hour", order, ["latitude", "longitude"])
    flown = steps.groupBy(*flight).agg(F.coalesce(F.sum(haversine_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude")), F.lit(0.0)).alias("distance_km"))
    return summary.join(flown, flight).select(
        "aircraft", "session_start", "session_end", F.col("sign.callsign").alias("callsign"), "max_altitude",
        "positions", F.col("first.latitude").alias("first_latitude"), F.col("first.longitude").alias("first_longitude"),
        F.col("last.latitude").alias("last_latitude"), F.col("last.longitude").alias("last_longitude"), "distance_km")


def aircraft_encounters(messages: DataFrame, max_km: float = 10, max_feet: int = 1000, max_seconds: int = 60,
                        gap_minutes: int = 30) -> DataFrame:
    """Times at which two aircraft in the air were close to each other.

    Positions meet in cells of space and time a few times as wide as the
    limits. One of them looks into the neighbouring cells it can reach, so each
    pair meets once. Contacts at the same instant are added up before a pair's
    contacts are divided at pauses longer than ``gap_minutes``.
    """
    size, span = 3 * chord(max_km) + 1e-9, 3 * max_seconds + 1
    at = (messages.where("in_air AND aircraft IS NOT NULL AND msg_time IS NOT NULL AND altitude IS NOT NULL")
          .where(_on_earth()).select(F.upper("aircraft").alias("aircraft"), "msg_time", "latitude", "longitude",
                                     "altitude").distinct()
          .withColumn("second", _seconds("msg_time")))
    own = at.withColumn("cell", cell("latitude", "longitude", size)).withColumn("time_cell", F.floor(F.col("second") / span))
    reach = F.sequence(F.floor((F.col("second") - max_seconds - 1) / span), F.floor((F.col("second") + max_seconds + 1) / span))
    around = (at.select("*", F.explode(cells_within("latitude", "longitude", max_km, size)).alias("cell"))
              .select("*", F.explode(reach).alias("time_cell")))
    within = F.expr(f"INTERVAL {int(max_seconds)} SECONDS")
    distance = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    apart = F.col("a.msg_time") - F.col("b.msg_time")
    contacts = (own.alias("a").join(around.alias("b"), (F.col("a.cell") == F.col("b.cell"))
                                    & (F.col("a.time_cell") == F.col("b.time_cell"))
                                    & (F.col("a.aircraft") < F.col("b.aircraft"))
                                    & (F.abs(F.col("a.altitude").cast("long") - F.col("b.altitude")) <= max_feet)
                                    & (apart <= within) & (-apart <= within) & (distance <= max_km))
                .select(F.col("a.aircraft").alias("aircraft_a"), F.col("b.aircraft").alias("aircraft_b"),
                        F.least("a.msg_time", "b.msg_time").alias("msg_time"), distance.alias("km"))
                .groupBy("aircraft_a", "aircraft_b", "msg_time").agg(F.count("*").alias("n"), F.min("km").alias("km")))
    pair = ["aircraft_a", "aircraft_b"]
    return (session_numbers(contacts, pair, gap_minutes).groupBy(*pair, "session")
            .agg(F.min("msg_time").alias("encounter_start"), F.max("msg_time").alias("encounter_end"),
                 F.sum("n").alias("contacts"), F.min("km").alias("min_distance_km")).drop("session"))


def flight_weather(messages: DataFrame, stations: DataFrame, readings: DataFrame, max_km: float = 100,
                   max_hours: int = 12) -> DataFrame:
    """The last temperature reading, before each position report, of the nearest
    weather station that has one.

    ``readings`` are hourly observations. Each is carried over the hours up to
    the station's next one, at most ``max_hours``. The readings that count near
    a cell during an hour are listed once, so that every report travels once
    and picks its own from the list.
    """
    size = chord(max_km) / 2 + 1e-9
    reports = (messages.where("msg_type = '3' AND aircraft IS NOT NULL AND msg_time IS NOT NULL").where(_on_earth())
               .select("file_name", "line_no", "aircraft", "msg_time", "latitude", "longitude",
                       cell("latitude", "longitude", size).alias("cell"),
                       F.floor(_seconds("msg_time") / 3600).alias("hour_slot")))
    around = (stations.where("station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
              .groupBy("station_id").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
              .select("station_id", "place", F.explode(cells_within("place.latitude", "place.longitude", max_km, size))
                      .alias("cell")))
    following = F.lead("read_hour").over(Window.partitionBy("station_id").orderBy("read_hour"))
    until = F.least(following - 1, F.col("read_hour") + max_hours)
    carried = (readings.where(F.col("temperature") != MISSING_READING)
               .groupBy("station_id", "date", "hour").agg(F.max("temperature").alias("temperature"))
               .withColumn("read_hour", F.unix_date("date") * 24 + F.col("hour"))
               .withColumn("until", until).withColumn("hour_slot", F.explode(F.sequence("read_hour", "until")))
               .withColumn("reading_time", F.make_timestamp_ntz(
                   F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0)))
               .select("station_id", "hour_slot", "reading_time", "temperature"))
    listed = (reports.select("cell", "hour_slot").distinct().join(around, "cell")
              .join(carried, ["station_id", "hour_slot"]).groupBy("cell", "hour_slot")
              .agg(F.collect_list(F.struct("station_id", "place", "reading_time", "temperature")).alias("listed")))

    def reading(r: Column) -> Column:
        km = haversine_km("latitude", "longitude", r["place"]["latitude"], r["place"]["longitude"])
        fresh = F.col("msg_time") - r["reading_time"] <= F.expr(f"INTERVAL {int(max_hours)} HOURS")
        return F.when(fresh & (km <= max_km), F.struct(
            km.alias("distance_km"), r["station_id"].alias("station_id"), r["reading_time"].alias("reading_time"),
            r["temperature"].alias("temperature")))

    return (reports.join(listed, ["cell", "hour_slot"], "left")
            .withColumn("found", F.array_min(F.transform("listed", reading)))
            .groupBy("file_name", "line_no", "aircraft", "msg_time").agg(F.min("found").alias("found"))
            .select("file_name", "line_no", "aircraft", "msg_time", "found.station_id", "found.distance_km",
                    "found.reading_time", "found.temperature"))
