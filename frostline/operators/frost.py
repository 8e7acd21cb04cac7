"""Frost-day analytics over the hourly network.

A frost day is a station day whose **maximum** hourly temperature is below
zero. The missing-value code -999 counts as a reading here (so a day holding
only -999 is a frost day), because the frost statistics are defined on the
readings as delivered; ``hourly_daily_temperature_stats`` is the analysis
that leaves missing readings out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.stats import pearson
from frostline.sources.hourly import MISSING_READING


def hourly_daily_temperature_stats(obs: DataFrame) -> DataFrame:
    """Daily count, min, max and mean of the readings that are not missing."""
    t = F.col("temperature")
    return (obs.where(t.isNotNull() & (t != MISSING_READING))
            .groupBy("station_id", "date")
            .agg(F.count("*").alias("readings"), F.min(t).alias("min_temperature"),
                 F.max(t).alias("max_temperature"), F.avg(t).alias("mean_temperature")))


def daily_frost_flags(obs: DataFrame) -> DataFrame:
    """Per station and day: maximum temperature and frost flag (max < 0)."""
    return (obs.groupBy("station_id", "date")
            .agg(F.max("temperature").alias("max_temperature"))
            .select("station_id", "date", F.year("date").alias("year"), "max_temperature",
                    F.when(F.col("max_temperature") < 0, 1).otherwise(0).alias("frost")))


def yearly_frost_days(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("station_id", "year")
            .agg(F.sum("frost").cast("bigint").alias("frost_days")))


def first_last_frost(flags: DataFrame) -> DataFrame:
    return (flags.where(F.col("frost") == 1).groupBy("station_id", "year")
            .agg(F.min("date").alias("first_frost"), F.max("date").alias("last_frost"),
                 F.count("*").alias("frost_days")))


def frost_season_length(flags: DataFrame) -> DataFrame:
    """Days between the first and last frost day of each winter.

    A winter runs from July to June and is named after the year it starts in.
    """
    winter = F.year(F.add_months("date", -6))
    first, last = F.min("date"), F.max("date")
    return (flags.where(F.col("frost") == 1).groupBy("station_id", winter.alias("winter"))
            .agg(first.alias("first_frost"), last.alias("last_frost"),
                 F.datediff(last, first).alias("season_days")))


def frost_day_histogram(yearly: DataFrame, year: int = 2024) -> DataFrame:
    return (yearly.where(F.col("year") == year).groupBy("frost_days")
            .agg(F.count("*").alias("stations")))


def station_search(stations: DataFrame, terms: Sequence[str] = ("kempten",)) -> DataFrame:
    """Stations whose lower-cased name contains any term as a literal substring."""
    name = F.lower(F.col("name"))
    cond = F.lit(False)
    for t in terms:
        cond = cond | name.contains(F.lower(F.lit(t)))
    return (stations.where(F.col("name").isNotNull() & cond)
            .select("station_id", "name").distinct())


def frost_rolling_means(yearly: DataFrame, found: DataFrame) -> DataFrame:
    """Trailing 5-row and 20-row means of yearly frost days per found station."""
    w = Window.partitionBy("station_id").orderBy("year")
    return (yearly.join(found.select("station_id").distinct(), "station_id", "left_semi")
            .select("station_id", "year", "frost_days",
                    F.avg("frost_days").over(w.rowsBetween(-4, 0)).alias("mean_5"),
                    F.avg("frost_days").over(w.rowsBetween(-19, 0)).alias("mean_20")))


def elevation_frost_corr(yearly: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year, the correlation of station elevation and frost days.

    Years where it is undefined (under two pairs, a constant column) drop.
    """
    joined = yearly.join(stations.select("station_id", "elevation"), "station_id")
    return (joined.where(F.col("elevation").isNotNull()).groupBy("year")
            .agg(pearson("elevation", "frost_days").alias("corr"))
            .where(F.col("corr").isNotNull()))


def station_locations(stations: DataFrame) -> DataFrame:
    return (stations.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .select("station_id", "longitude", "latitude").distinct())


def station_duration(stations: DataFrame) -> DataFrame:
    """Operating years (not clipped) and the display weight (max(d, 0) + 1) * 6."""
    d = F.year("to_date") - F.year("from_date")
    return (stations.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
            .select("station_id", d.alias("duration"),
                    ((F.greatest(d, F.lit(0)) + 1) * 6).alias("weight")))


def frost_days_regression(yearly: DataFrame, stations: DataFrame) -> DataFrame:
    """Least-squares fit frost_days = a + b1 * elevation + b2 * latitude.

    One pass of centred second moments (``var_pop``/``covar_pop``, which Spark
    merges stably across partitions) gives the normal equations; the 2x2
    system is solved in column expressions, so nothing leaves the cluster.
    Coefficients are NULL when the design is singular.
    """
    pts = (stations.select("station_id", "elevation", "latitude").distinct()
           .where(F.col("elevation").isNotNull() & F.col("latitude").isNotNull()))
    rows = yearly.join(pts, "station_id").select(
        F.col("frost_days").cast("double").alias("y"),
        F.col("elevation").alias("x1"), F.col("latitude").alias("x2"))
    m = rows.agg(F.count("*").alias("n"),
                 F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
                 F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"),
                 F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
                 F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    ok = (F.col("n") >= 3) & (scale > 0) & (det > scale * 1e-12)
    b1 = F.when(ok, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(ok, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = m.select("*", b1.alias("b_elevation"), b2.alias("b_latitude"))
    explained = F.col("b_elevation") * F.col("s1y") + F.col("b_latitude") * F.col("s2y")
    return fitted.select(
        (F.col("my") - F.col("b_elevation") * F.col("m1")
         - F.col("b_latitude") * F.col("m2")).alias("intercept"),
        "b_elevation", "b_latitude", F.col("n").alias("rows"),
        F.when(F.col("syy") > 0, explained / F.col("syy")).alias("r2"))
