"""Analytics over aircraft receiver messages and track points.

Receiver logs are dominated by a few transmitters (a ground transponder can
send a tenth of all lines), so the operators here avoid putting one
aircraft's rows into one task: distinct counts go through map-side partial
aggregation, and the sequential computations (sessions, lateness, track
length) run per aircraft-hour or per file block and carry only one row per
block across block borders (see ``frostline.functions.ordering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import haversine_km
from frostline.functions.ordering import previous_row, running_max_before, running_sum
from frostline.sources.adsb import MIN_MESSAGE_FIELDS, POSITION_TYPES, hour_slot, valid_messages

# Lines per block when a file's rows are processed in order.
LINE_BLOCK = 1 << 20


def slotted(valid: DataFrame) -> DataFrame:
    """Valid messages with a known date and hour, and their hour ``slot``."""
    return (valid.where(F.col("msg_date").isNotNull() & F.col("msg_hour").isNotNull())
            .withColumn("slot", hour_slot(F.col("msg_date"), F.col("msg_hour"))))


def distinct_aircraft_per_hour(messages: DataFrame) -> DataFrame:
    """Exact distinct aircraft per hour slot, in time order."""
    return (slotted(valid_messages(messages)).groupBy("slot")
            .agg(F.count_distinct("aircraft").alias("aircraft")).orderBy("slot"))


def distinct_aircraft_per_day(messages: DataFrame) -> DataFrame:
    return (valid_messages(messages).where(F.col("msg_date").isNotNull())
            .groupBy(F.col("msg_date").alias("day"))
            .agg(F.count_distinct("aircraft").alias("aircraft")))


def approx_distinct_aircraft_per_hour(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct aircraft per hour from mergeable HLL sketches.

    The sketch keeps exact coupon lists for small slots and switches to
    registers (relative standard error about 0.8% at ``lg_config_k=14``)
    for busy ones; per-slot sketches can be stored and unioned across days.
    """
    return (slotted(valid_messages(messages)).groupBy("slot")
            .agg(F.hll_sketch_agg("aircraft", lg_config_k).alias("_s"))
            .select("slot", F.hll_sketch_estimate("_s").cast("double").alias("aircraft_estimate")))


def receiver_hourly_coverage(messages: DataFrame) -> DataFrame:
    """Messages, distinct aircraft and the share of valid position messages
    per receiver file and hour, to compare receivers."""
    valid = F.col("msg_type").isin(POSITION_TYPES) & F.col("aircraft").isNotNull()
    return (slotted(messages).groupBy("file_name", "slot")
            .agg(F.count("*").alias("messages"), F.count_distinct("aircraft").alias("aircraft"),
                 (F.count_if(valid) / F.count("*")).alias("valid_share")))


def top_aircraft_by_messages(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` aircraft with most valid messages, ties by id."""
    counts = valid_messages(messages).groupBy("aircraft").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.desc("messages"), "aircraft").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), "aircraft"))
    return top.select(rank.cast("bigint").alias("rank"), "aircraft", "messages")


def aircraft_hourly_positions(messages: DataFrame) -> DataFrame:
    pos = (messages.where((F.col("msg_type") == "3") & F.col("aircraft").isNotNull()
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return (slotted(pos).groupBy("aircraft", "slot")
            .agg(F.count("*").alias("positions"), F.avg("latitude").alias("mean_latitude"),
                 F.avg("longitude").alias("mean_longitude")))


def session_numbers(times: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Add ``session``: how many silences longer than ``gap_minutes`` came before.

    ``times`` has one row per key and ``msg_time``. The previous time and the
    running number are computed per key and hour and carried across hours (one
    row per hour), so a key that never pauses is spread over many tasks.
    """
    hourly = times.withColumn("_hour", F.date_trunc("hour", "msg_time"))
    with_prev = previous_row(hourly, keys, "_hour", ["msg_time"], ["msg_time"], out="_prev")
    gap = F.col("msg_time") - F.col("_prev.msg_time")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (gap > F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")), 1)
        .otherwise(0))
    return running_sum(starts, keys, "_hour", ["msg_time"], "_start", out="session").drop("_hour", "_prev", "_start")


def aircraft_flight_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each aircraft split at silences longer than ``gap_minutes``.

    Messages at the same instant are counted together first.
    """
    times = (messages.where(F.col("aircraft").isNotNull() & F.col("msg_time").isNotNull())
             .groupBy("aircraft", "msg_time").agg(F.count("*").alias("n")))
    return (session_numbers(times, ["aircraft"], gap_minutes).groupBy("aircraft", "session")
            .agg(F.min("msg_time").alias("session_start"), F.max("msg_time").alias("session_end"),
                 F.sum("n").alias("messages"))
            .select("aircraft", "session_start", "session_end", "messages"))


def adsb_quality_report(fields: DataFrame, messages: DataFrame) -> DataFrame:
    """Per receiver file: lines, short lines, messages and defect counts.

    ``fields`` is the raw table with its split fields (``adsb_fields``);
    ``messages`` the parsed message rows of the same table. Lateness needs
    the running maximum of message times in line order; it is computed per
    block of lines and carried across blocks, so one huge file does not
    become one task.
    """
    per_line = (fields.groupBy("file_name")
                .agg(F.count("*").alias("lines"),
                     F.sum((F.size("fields") < MIN_MESSAGE_FIELDS).cast("int")).alias("short_lines")))
    repeated = (fields.groupBy("file_name", "line").agg(F.count("*").alias("_k"))
                .groupBy("file_name").agg(F.sum(F.col("_k") - 1).alias("repeated")))
    timed = (messages.select("file_name", "line_no", "msg_time")
             .withColumn("_block", F.floor(F.col("line_no") / LINE_BLOCK)))
    late = (running_max_before(timed, ["file_name"], "_block", ["line_no"], "msg_time",
                               out="_max_before")
            .groupBy("file_name")
            .agg(F.sum((F.col("msg_time") < F.col("_max_before")).cast("int")).alias("late")))
    msg = (messages.groupBy("file_name")
           .agg(F.count("*").alias("messages"),
                F.sum(F.col("msg_date").isNull().cast("int")).alias("bad_dates"),
                F.sum(F.col("aircraft").isNull().cast("int")).alias("no_aircraft")))
    out = (per_line.join(repeated, "file_name", "left").join(msg, "file_name", "left")
           .join(late, "file_name", "left"))
    cols = ["lines", "short_lines", "messages", "bad_dates", "no_aircraft", "repeated", "late"]
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in cols])


# ---------------------------------------------------------------------------
# Tracks

def entity_tracks(points: DataFrame) -> DataFrame:
    """Each aircraft's positions as one list ordered by file name and line.

    The result holds every point of an aircraft in one row, so that row is
    necessarily built in one task; the list is assembled from map-side
    partial lists and sorted once.
    """
    rec = F.struct("file_name", "line_no", F.col("longitude").alias("lon"),
                   F.col("latitude").alias("lat"))
    return (points.groupBy("aircraft").agg(F.array_sort(F.collect_list(rec)).alias("_p"))
            .select("aircraft", F.transform("_p", lambda p: F.struct(
                p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("points")))


def track_length_km(points: DataFrame) -> DataFrame:
    """Number of points and great-circle length of each aircraft's track.

    Consecutive points are paired per (aircraft, file, block of lines); the
    pair across a block border comes from a per-block table. Aircraft ids
    of parsed points are never NULL.
    """
    staged = (points
              .withColumn("_block", F.struct("file_name", F.floor(F.col("line_no") / LINE_BLOCK)
                                             .alias("b"))))
    paired = previous_row(staged, ["aircraft"], "_block", ["file_name", "line_no"],
                          ["latitude", "longitude"], out="_prev")
    step = haversine_km("_prev.latitude", "_prev.longitude", "latitude", "longitude")
    return (paired.groupBy("aircraft")
            .agg(F.count("*").alias("points"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("length_km")))
