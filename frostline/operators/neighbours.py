"""Stations of the daily network compared with those around them.

Works on anomalies, so that stations of different climates can be compared.
Stations meet through cubes on the unit sphere. A station's record holds at
most one row per day, which bounds every group that is handled as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import EARTH_RADIUS_KM, cell, cells_within, chord, haversine_km
from frostline.operators.daily import daily_tmax_anomaly
from frostline.session import shared_dir

_DAYS = 366
_STEADY = 1e-12  # variation below this part of the squares is rounding


def station_places(stations: DataFrame) -> DataFrame:
    """One position per station with both coordinates, the smallest of several."""
    return (stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("station_id")
            .agg(F.min(F.struct("latitude", "longitude")).alias("place"))
            .select("station_id", "place.latitude", "place.longitude"))


def temperature_grid(obs: DataFrame, stations: DataFrame, step: int = 5, max_km: float = 500) -> DataFrame:
    """Daily TMAX and anomaly at the centres of cells of ``step`` degrees.

    Both are means of the stations less than ``max_km`` away, weighted by
    1 - distance / max_km. Station and grid meet once; only the resulting
    weights are joined with the days, whose sums then merge in any order.
    """
    rows, columns = 180 // step, 360 // step
    grid = obs.sparkSession.range(rows * columns).select(
        (F.floor(F.col("id") / columns) * step - 90 + step / 2).alias("point_latitude"),
        (F.col("id") % columns * step - 180 + step / 2).alias("point_longitude"))
    size = chord(max_km) / 2 + 1e-9
    around = station_places(stations).withColumn(
        "cell", F.explode(cells_within("latitude", "longitude", max_km, size)))
    weight = 1 - haversine_km("latitude", "longitude", "point_latitude", "point_longitude") / max_km
    weights = (grid.withColumn("cell", cell("point_latitude", "point_longitude", size)).join(around, "cell")
               .withColumn("weight", weight).where("weight > 0"))
    mean = lambda name: F.sum(F.col("weight") * F.col(name)) / F.sum("weight")
    return (daily_tmax_anomaly(obs).join(weights, "station_id").groupBy("point_latitude", "point_longitude", "date")
            .agg(F.count("*").alias("stations"), mean("tmax").alias("tmax"), mean("anomaly").alias("anomaly"))
            .withColumnsRenamed({"point_latitude": "latitude", "point_longitude": "longitude"}))


# ---------------------------------------------------------------------------
# Correlated stations

_SUMS = ["days", "x", "y", "xx", "yy", "xy"]


def _pair_sums(max_km: float):
    """Sums over the shared days of one year, for all pairs of a home station
    of one cube and a visitor of larger id that is near it."""
    def sums(key, table):
        ids = table.column("station_id").to_numpy(zero_copy_only=False)
        place = np.radians(np.column_stack([table.column(c).to_numpy() for c in ("latitude", "longitude")]))
        series = table.column("anomalies").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, _DAYS)
        home = np.flatnonzero(table.column("home").to_numpy(zero_copy_only=False))
        a, b = place[home][:, None], place[None]
        half = np.sin((b - a) / 2) ** 2
        root = np.sqrt(half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1])
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(root, 1))
        known = (~np.isnan(series)).astype(np.float64)
        value = np.nan_to_num(series)
        found = {"days": known[home] @ known.T, "x": value[home] @ known.T, "y": known[home] @ value.T,
                 "xx": value[home] ** 2 @ known.T, "yy": known[home] @ (value ** 2).T, "xy": value[home] @ value.T}
        i, j = np.nonzero((km <= max_km) & (ids[home][:, None] < ids[None]) & (found["days"] > 0))
        return pa.table({"a": pa.array(ids[home][i], pa.string()), "b": pa.array(ids[j], pa.string()),
                         "distance_km": km[i, j], **{c: found[c][i, j] for c in _SUMS}})
    return sums


def correlated_stations(obs: DataFrame, stations: DataFrame, max_km: float = 1000, min_days: int = 365,
                        k: int = 5) -> DataFrame:
    """Each station's ``k`` best correlated stations at most ``max_km`` away.

    A station's year is one row of days. It goes to every cube its surroundings
    reach, where matrix products give the sums of all pairs at once; a pair's
    sums of all years make its correlation. Pairs need ``min_days`` shared days.
    """
    size = chord(max_km) / 2 + 1e-9
    day = F.struct(F.dayofyear("date").alias("day"), "anomaly")
    series = F.map_from_entries(F.collect_list(day))
    years = (daily_tmax_anomaly(obs).groupBy("station_id", F.year("date").alias("year")).agg(series.alias("days"))
             .select("station_id", "year", F.transform(F.sequence(F.lit(1), F.lit(_DAYS)), lambda d: F.coalesce(
                 F.try_element_at("days", d), F.lit(float("nan")))).alias("anomalies")))
    places = station_places(stations).withColumn("own", cell("latitude", "longitude", size))
    visits = places.withColumn("cell", F.explode(cells_within("latitude", "longitude", max_km, size)))
    homes = places.select(F.col("own").alias("cell")).distinct()  # other cubes have no pairs
    met = (years.join(visits.join(homes, "cell", "left_semi"), "station_id")
           .select("station_id", "latitude", "longitude", "year", "cell", (F.col("cell") == F.col("own")).alias("home"),
                   "anomalies"))
    sums = met.groupBy("cell", "year").applyInArrow(
        _pair_sums(max_km), "a string, b string, distance_km double, " + ", ".join(f"{c} double" for c in _SUMS))
    spread = lambda x, xx: F.col(xx) - F.col(x) * F.col(x) / F.col("days")
    varies = lambda x, xx: spread(x, xx) > _STEADY * F.col(xx)
    pairs = (sums.groupBy("a", "b").agg(F.min("distance_km").alias("distance_km"), *[F.sum(c).alias(c) for c in _SUMS])
             .where(F.col("days") >= min_days).where(varies("x", "xx") & varies("y", "yy"))
             .withColumn("correlation", (F.col("xy") - F.col("x") * F.col("y") / F.col("days"))
                         / F.sqrt(spread("x", "xx") * spread("y", "yy"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("station_id"), F.col("b").alias("reference_id")),
                             F.struct(F.col("b").alias("station_id"), F.col("a").alias("reference_id"))))
    best = Window.partitionBy("station_id").orderBy(F.desc(F.round("correlation", 6)), "reference_id")
    return (pairs.select(both.alias("pair"), F.col("days").cast("long").alias("days"), "distance_km", "correlation")
            .select("pair.*", "days", "distance_km", "correlation")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place"))


# ---------------------------------------------------------------------------
# Breaks

def _best_cut(values: np.ndarray, min_days: int) -> tuple[int, float | None]:
    """The cut that separates two means most clearly, and its statistic."""
    n, variance = len(values), values.var()
    first = np.arange(min_days, n - min_days + 1)
    if not len(first) or not variance > _STEADY * np.square(values).mean():
        return 0, None
    before = np.cumsum(values)[first - 1]
    shift = (values.sum() - before) / (n - first) - before / first
    statistic = first * (n - first) / n * shift ** 2 / variance
    at = int(statistic.argmax())
    return int(first[at]), float(statistic[at])


def _stretches(min_days: int, min_statistic: float):
    """Cuts one station's differences until no part has a clear break."""
    def divide(key, table):
        table = table.sort_by("date")
        values, dates = table.column("difference").to_numpy(), table.column("date").to_pylist()
        final, waiting = [], [(0, len(values))]
        while waiting:
            start, end = waiting.pop()
            cut, statistic = _best_cut(values[start:end], min_days)
            if statistic is not None and statistic >= min_statistic:
                waiting += [(start + cut, end), (start, start + cut)]  # the earlier part comes first
            else:
                final.append({"station_id": key[0].as_py(), "start_date": dates[start], "end_date": dates[end - 1],
                              "days": end - start, "mean_difference": float(values[start:end].mean()),
                              "shift": None, "statistic": statistic})
        for earlier, later in zip(final, final[1:]):
            later["shift"] = later["mean_difference"] - earlier["mean_difference"]
        return pa.Table.from_pylist(final, schema=pa.schema([
            ("station_id", pa.string()), ("start_date", pa.date32()), ("end_date", pa.date32()), ("days", pa.int64()),
            ("mean_difference", pa.float64()), ("shift", pa.float64()), ("statistic", pa.float64())]))
    return divide


def station_breaks(obs: DataFrame, stations: DataFrame, box_degrees: float = 20, min_days: int = 180,
                   min_statistic: float = 10) -> DataFrame:
    """Stretches of each station's record between shifts against its neighbours.

    Neighbours are the other stations in the same box of latitude and
    longitude. Their anomalies are added up per box and date, and each station
    takes its own away, so stations are never paired.
    """
    shared_dir(obs.sparkSession)
    boxes = station_places(stations).select(
        "station_id", F.floor(F.col("latitude") / box_degrees).alias("row"),
        F.floor(F.col("longitude") / box_degrees).alias("column"))
    known = daily_tmax_anomaly(obs).join(boxes, "station_id").select(
        "station_id", "row", "column", "date", "anomaly").checkpoint()
    around = known.groupBy("row", "column", "date").agg(F.count("*").alias("n"), F.sum("anomaly").alias("sum"))
    neighbours = (F.col("sum") - F.col("anomaly")) / (F.col("n") - 1)
    return (known.join(around.where("n > 1"), ["row", "column", "date"])
            .select("station_id", "date", (F.col("anomaly") - neighbours).alias("difference"))
            .groupBy("station_id").applyInArrow(
                _stretches(min_days, min_statistic),
                "station_id string, start_date date, end_date date, days long, mean_difference double, "
                "shift double, statistic double"))
