"""Daily climate analytics over observations of the daily network.

Observation rows are ``(station_id, ..., date, element, value)`` with values
in tenths (°C for TMAX and TMIN, mm for PRCP). Name-based analyses pool all
stations that share a normalised name; the per-station analyses key on the
station id. Every analysis groups by station, so one call covers all
stations at once and Spark spreads the stations over tasks.

Rolling means use row frames ("the 10 rows before and after"), not calendar
frames: a gap in the series widens the frame. Each rolling window is
partitioned by station and runs over at most one row per day of year or per
year, so its partitions stay small however long the record is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.stats import ls_slope, pearson

TMAX, TMIN, PRCP = "TMAX", "TMIN", "PRCP"


def _elem(name: str):
    return F.when(F.col("element") == name, F.col("value"))


def with_station_names(obs: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``station_name``; observations of unnamed or unlisted stations drop.

    ``names`` has one row per station and name, far smaller than the
    observations; adaptive execution broadcasts it when its measured size
    allows and falls back to a shuffle join otherwise.
    """
    return obs.join(names, "station_id")


def daily_temperature_series(named: DataFrame) -> DataFrame:
    """Per station name and date: largest TMAX and TMIN in °C."""
    return (named.where(F.col("element").isin(TMAX, TMIN))
            .groupBy("station_name", "date")
            .agg((F.max(_elem(TMAX)) / 10).alias("tmax"), (F.max(_elem(TMIN)) / 10).alias("tmin"))
            .select("station_name", "date", F.dayofyear("date").alias("day_of_year"),
                    "tmax", "tmin"))


def yearly_precipitation(named: DataFrame) -> DataFrame:
    return (named.where(F.col("element") == PRCP)
            .groupBy("station_name", F.year("date").alias("year"))
            .agg((F.sum("value") / 10).alias("precipitation")))


def day_of_year_tmax_mean(named: DataFrame) -> DataFrame:
    return (named.where(F.col("element") == TMAX)
            .groupBy("station_name", F.dayofyear("date").alias("day_of_year"))
            .agg((F.avg("value") / 10).alias("mean_tmax")))


def day_of_year_tmax_smoothed(doy_mean: DataFrame, before: int = 10, after: int = 10) -> DataFrame:
    """Centred moving mean over up to ``before`` and ``after`` neighbouring rows."""
    w = (Window.partitionBy("station_name").orderBy("day_of_year")
         .rowsBetween(-before, after))
    return doy_mean.withColumn("smoothed", F.avg("mean_tmax").over(w))


def yearly_mean_temperatures(named: DataFrame) -> DataFrame:
    return (named.where(F.col("element").isin(TMAX, TMIN))
            .groupBy("station_name", F.year("date").alias("year"))
            .agg((F.avg(_elem(TMAX)) / 10).alias("mean_tmax"),
                 (F.avg(_elem(TMIN)) / 10).alias("mean_tmin")))


def yearly_tmax_trend(named: DataFrame, before: int = 9, after: int = 10) -> DataFrame:
    """Yearly mean TMAX and its moving mean over 9 rows before and 10 after."""
    yearly = (named.where(F.col("element") == TMAX)
              .groupBy("station_name", F.year("date").alias("year"))
              .agg((F.avg("value") / 10).alias("mean_tmax")))
    w = Window.partitionBy("station_name").orderBy("year").rowsBetween(-before, after)
    return yearly.withColumn("trend", F.avg("mean_tmax").over(w))


def yearly_tmin_tmax_corr(series: DataFrame) -> DataFrame:
    """Pearson correlation of daily TMIN and TMAX per station name and year."""
    both = F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
    return (series.groupBy("station_name", F.year("date").alias("year"))
            .agg(pearson(F.when(both, F.col("tmin")), F.when(both, F.col("tmax"))).alias("corr")))


def monthly_climatology(obs: DataFrame) -> DataFrame:
    """Per station and calendar month: mean TMAX, mean TMIN (°C) and the mean
    monthly precipitation sum (mm) over the years with PRCP in that month."""
    per_month = (obs.where(F.col("element").isin(TMAX, TMIN, PRCP))
                 .groupBy("station_id", "year", "month")
                 .agg(F.sum(_elem(TMAX)).alias("tx_sum"), F.count(_elem(TMAX)).alias("tx_n"),
                      F.sum(_elem(TMIN)).alias("tn_sum"), F.count(_elem(TMIN)).alias("tn_n"),
                      F.sum(_elem(PRCP)).alias("p_sum")))
    return (per_month.groupBy("station_id", "month")
            .agg((F.try_divide(F.sum("tx_sum"), F.sum("tx_n")) / 10).alias("mean_tmax"),
                 (F.try_divide(F.sum("tn_sum"), F.sum("tn_n")) / 10).alias("mean_tmin"),
                 (F.avg("p_sum") / 10).alias("mean_prcp")))


def daily_tmax(obs: DataFrame) -> DataFrame:
    """Largest TMAX per station and date, in tenths."""
    return (obs.where(F.col("element") == TMAX)
            .groupBy("station_id", "date").agg(F.max("value").alias("tmax_tenths")))


def daily_tmax_anomaly(obs: DataFrame) -> DataFrame:
    """Each day's TMAX against the station's mean for that day of the year.

    The rows are hash-partitioned by (station, day of year) before the daily
    maximum, so the daily aggregate and the per-day-of-year window share one
    shuffle; a window partition holds one row per year of record.
    """
    tmax = (obs.where(F.col("element") == TMAX)
            .select("station_id", "date", "value", F.dayofyear("date").alias("_doy"))
            .repartition("station_id", "_doy")
            .groupBy("station_id", "_doy", "date").agg((F.max("value") / 10).alias("tmax")))
    normal = F.avg("tmax").over(Window.partitionBy("station_id", "_doy"))
    return tmax.select("station_id", "date", "tmax", normal.alias("normal")).withColumn(
        "anomaly", F.col("tmax") - F.col("normal"))


def heat_spells(obs: DataFrame, threshold_tenths: int = 300, min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot days (largest TMAX >= 30.0 °C) of 3 or more days.

    Consecutive dates share ``date - row_number``; the window runs over the
    hot days of one station, at most one row per calendar day of record.
    """
    hot = daily_tmax(obs).where(F.col("tmax_tenths") >= threshold_tenths)
    rn = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    runs = hot.withColumn("_run", F.date_sub("date", rn))
    return (runs.groupBy("station_id", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").cast("int").alias("days"),
                 (F.max("tmax_tenths") / 10).alias("max_tmax"))
            .where(F.col("days") >= min_days)
            .select("station_id", "start_date", "end_date", "days", "max_tmax"))


def precip_top_days(obs: DataFrame, n: int = 3) -> DataFrame:
    """Each station's ``n`` wettest days, ties to the earlier date."""
    daily = (obs.where(F.col("element") == PRCP)
             .groupBy("station_id", "date").agg((F.max("value") / 10).alias("prcp")))
    w = Window.partitionBy("station_id").orderBy(F.desc("prcp"), "date")
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("station_id", "rank", "date", "prcp"))


def approx_tmax_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of daily TMAX (°C) per station.

    ``percentile_approx`` keeps a bounded sketch per station and returns
    actual sample values within a rank error of ``n / accuracy``.
    """
    t = F.col("value") / 10
    return (obs.where(F.col("element") == TMAX).groupBy("station_id")
            .agg(F.count("*").alias("count"),
                 F.percentile_approx(t, [0.5, 0.9], accuracy).alias("_q"))
            .select("station_id", "count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def tmax_trend_per_station(obs: DataFrame) -> DataFrame:
    """Least-squares trend of yearly mean TMAX, in °C per decade."""
    yearly = (obs.where(F.col("element") == TMAX)
              .groupBy("station_id", "year").agg((F.avg("value") / 10).alias("mean_tmax")))
    return (yearly.groupBy("station_id")
            .agg(F.count("*").alias("years"),
                 (ls_slope("mean_tmax", "year") * 10).alias("slope_per_decade")))
