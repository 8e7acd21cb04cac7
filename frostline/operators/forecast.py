"""Forecasting frost days from past readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PRIOR_DAYS = 10  # weight of the wider group's share in a narrow one


def forecast_targets(days: DataFrame) -> DataFrame:
    """Days whose station has a row for the day before: station_id, date, year,
    month, warmth (the day before's maximum in whole °C, from -40 to 40) and
    frost. ``days`` holds station_id, date and max_temperature."""
    series = Window.partitionBy("station_id").orderBy("date")
    warmth = F.floor(F.greatest(F.lit(-40.0), F.least(F.lit(40.0), F.lag("max_temperature").over(series))))
    return (days.withColumn("warmth", F.when(F.lag("date").over(series) == F.date_sub("date", 1), warmth))
            .where("warmth IS NOT NULL")
            .select("station_id", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                    "warmth", (F.col("max_temperature") < 0).cast("int").alias("frost")))


def learn_frost_model(targets: DataFrame) -> DataFrame:
    """Chance of frost by the day before's warmth and the month.

    Rows with NULL month hold the chance for the warmth alone, the row with
    both NULL the overall share. Shares of few days lean towards the wider
    group's. The model has at most 81 * 13 + 1 rows.
    """
    counts = (targets.rollup("warmth", "month").agg(F.sum("frost").alias("frosts"), F.count("*").alias("n"))
              .where("n > 0"))
    overall = (counts.where("warmth IS NULL").select((F.col("frosts") / F.col("n")).alias("share")))
    lean = lambda wide: (F.col("frosts") + _PRIOR_DAYS * F.col(wide)) / (F.col("n") + _PRIOR_DAYS)
    by_warmth = (counts.where("warmth IS NOT NULL AND month IS NULL").join(F.broadcast(overall))
                 .select("warmth", lean("share").alias("wide")))
    by_month = (counts.where("month IS NOT NULL").join(by_warmth, "warmth")
                .select("warmth", "month", lean("wide").alias("probability")))
    null = F.lit(None)
    return (by_month.union(by_warmth.select("warmth", null.cast("int"), "wide"))
            .union(overall.select(null.cast("long"), null.cast("int"), "share")))


def forecast_frost(targets: DataFrame, model: DataFrame) -> DataFrame:
    """``targets`` with the model's probability of frost, and share, the
    constant forecast."""
    model = F.broadcast(model)  # at most 81 * 13 + 1 rows
    wide = model.where("warmth IS NOT NULL AND month IS NULL").select("warmth", F.col("probability").alias("wide"))
    share = model.where("warmth IS NULL").select(F.col("probability").alias("share"))
    return (targets.join(model.where("month IS NOT NULL"), ["warmth", "month"], "left")
            .join(wide, "warmth", "left").join(share)
            .withColumn("probability", F.coalesce("probability", "wide", "share")).drop("wide"))
