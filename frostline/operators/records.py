"""Completeness and quality of daily station records.

Observation rows are those of ``frostline.sources.ghcnd.parse_daily_obs``, with
values in tenths. Windows run over one station's days, or less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.daily import TMAX, TMIN, daily_tmax, daily_tmax_anomaly
from frostline.session import shared_dir


def station_gaps(obs: DataFrame) -> DataFrame:
    """Missing days and the longest gap of every station's record per element.

    Only days between the first and the last one can be missing. Of several
    longest gaps the earliest is given.
    """
    series = Window.partitionBy("station_id", "element").orderBy("date")
    before = F.lag("date").over(series)
    days = (obs.select("station_id", "element", "date").distinct()
            .withColumn("gap", F.coalesce(F.datediff("date", before) - 1, F.lit(0)))
            .withColumn("start", F.when(F.col("gap") > 0, F.date_add(before, 1))))
    longest = F.max(F.struct("gap", (-F.unix_date("start")).alias("early"), "start"))
    return (days.groupBy("station_id", "element")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sum("gap").alias("missing_days"), longest.alias("longest"))
            .select("station_id", "element", "first_date", "last_date", "missing_days",
                    F.col("longest.gap").alias("longest_gap"),
                    F.col("longest.start").alias("longest_gap_start")))


def check_observations(obs: DataFrame) -> DataFrame:
    """``obs`` (with quality_flag) and the reason to reject each row, or NULL.

    flagged: the source marks the value as suspect. conflicting: unflagged rows
    of one station, day and element differ. inverted: of what is left, the
    day's minimum is above its maximum; both go.
    """
    one = Window.partitionBy("station_id", "date", "element")
    day = Window.partitionBy("station_id", "date")
    fit = F.when(F.col("reason").isNull(), F.col("value"))
    return (obs.repartition("station_id", "date")  # serves both windows
            .withColumn("reason", F.when(F.col("quality_flag") != " ", "flagged"))
            .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                        .when(F.min(fit).over(one) < F.max(fit).over(one), "conflicting"))
            .withColumn("low", F.max(F.when(F.col("element") == TMIN, fit)).over(day))
            .withColumn("high", F.max(F.when(F.col("element") == TMAX, fit)).over(day))
            .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                        .when(F.col("element").isin(TMIN, TMAX) & (F.col("low") > F.col("high")), "inverted"))
            .drop("low", "high"))


def country_temperature_anomalies(obs: DataFrame, countries: DataFrame, first_year: int = 1991,
                                  last_year: int = 2020) -> DataFrame:
    """How far each year was from normal in each country, in °C.

    Every station month is compared with the same station's mean for that month
    in the base period, so stations that open or close don't shift the result.
    Station months without a base are left out.
    """
    months = (daily_tmax(obs).groupBy("station_id", F.year("date").alias("year"),
                                      F.month("date").alias("month"))
              .agg((F.avg("tmax_tenths") / 10).alias("mean")))
    based = F.when(F.col("year").between(first_year, last_year), F.col("mean"))
    normal = F.avg(based).over(Window.partitionBy("station_id", "month"))
    names = countries.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    return (months.withColumn("anomaly", F.col("mean") - normal).where("anomaly IS NOT NULL")
            .groupBy(F.substring("station_id", 1, 2).alias("country_code"), "year")
            .agg(F.count_distinct("station_id").alias("stations"), F.avg("anomaly").alias("anomaly"))
            .join(names, "country_code", "left")
            .select("country_code", "year", "country_name", "stations", "anomaly"))


def fill_missing_tmax(obs: DataFrame, stations: DataFrame, box_degrees: float = 20) -> DataFrame:
    """Estimates for the days that a station's TMAX record lacks, in °C.

    The estimate is the station's normal for that day of the year plus the mean
    anomaly on that date of the stations in the same box of latitude and
    longitude. Anomalies are summed per box and date first, so stations are
    never paired. Without a normal or neighbours the estimate is NULL.
    """
    shared_dir(obs.sparkSession)
    known = daily_tmax_anomaly(obs).checkpoint()
    before = F.lag("date").over(Window.partitionBy("station_id").orderBy("date"))
    missing = (known.select("station_id", before.alias("before"), "date")
               .where(F.datediff("date", "before") > 1)
               .select("station_id", F.explode(F.sequence(
                   F.date_add("before", 1), F.date_sub("date", 1))).alias("date"))
               .withColumn("day", F.dayofyear("date")))
    normals = known.groupBy("station_id", F.dayofyear("date").alias("day")).agg(
        F.any_value("normal").alias("normal"))
    place = F.min(F.struct("latitude", "longitude"))
    boxes = (stations.where("latitude IS NOT NULL AND longitude IS NOT NULL")
             .groupBy("station_id").agg(place.alias("place"))
             .select("station_id", F.floor(F.col("place.latitude") / box_degrees).alias("row"),
                     F.floor(F.col("place.longitude") / box_degrees).alias("column")))
    around = (known.join(boxes, "station_id").groupBy("row", "column", "date")
              .agg(F.count("*").alias("n"), F.avg("anomaly").alias("mean")))
    return (missing.join(normals, ["station_id", "day"], "left").join(boxes, "station_id", "left")
            .join(around, ["row", "column", "date"], "left")
            .select("station_id", "date", "normal", F.coalesce("n", F.lit(0)).alias("neighbours"),
                    (F.col("normal") + F.col("mean")).alias("estimate")))
