"""Areas where the tracks of several aircraft bunch together.

Places are put into cubes so small that any two places in neighbouring cubes
are near each other. Crowded areas are therefore settled by comparing cubes;
distances between places are only computed where too few aircraft are around,
and between clusters that the cubes leave apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.geo import cell, cells_within, chord, haversine_km
from frostline.functions.graph import connected_components
from frostline.session import shared_dir

_OFFSETS = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


def _cube_number(x: Column, y: Column, z: Column) -> Column:
    """One number for a cube; coordinates may have 20 bits and a sign."""
    return ((x + (1 << 20)) * (1 << 42) + (y + (1 << 20)) * (1 << 21) + z + (1 << 20)).cast("long")


def _with_cubes(places: DataFrame, max_km: float) -> DataFrame:
    """Add the numbers of the place's ``cube`` and of it and its neighbours
    (``around``), and a wider cube to find places within ``max_km``."""
    small = F.col("small")
    around = F.array(*[_cube_number(small["x"] + x, small["y"] + y, small["z"] + z) for x, y, z in _OFFSETS])
    return (places.withColumn("small", cell("latitude", "longitude", chord(max_km) * (1 - 1e-9) / math.sqrt(12)))
            .withColumn("around", around).withColumn("cube", _cube_number(small["x"], small["y"], small["z"]))
            .withColumn("wide", cell("latitude", "longitude", 2 * chord(max_km))).drop("small"))


def _near(a: DataFrame, b: DataFrame, max_km: float) -> DataFrame:
    """Pairs of a row ``a`` and a row ``b`` at most ``max_km`` apart."""
    reach = b.withColumn("wide", F.explode(cells_within("latitude", "longitude", max_km, 2 * chord(max_km))))
    return a.alias("a").join(reach.alias("b"), (F.col("a.wide") == F.col("b.wide")) & (
        haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= max_km))


def busy_places(points: DataFrame, max_km: float = 5, min_aircraft: int = 3) -> DataFrame:
    """Places with at least ``min_aircraft`` aircraft at most ``max_km`` away.

    ``points`` has aircraft, latitude and longitude. Returns one row per
    aircraft and busy place: points (how often it occurs) and cluster, equal for
    places that a chain of near busy places links. aircraft is upper-cased.
    """
    shared_dir(points.sparkSession)
    valid = points.where("aircraft <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    places = _with_cubes(valid.groupBy(F.upper("aircraft").alias("aircraft"), "latitude", "longitude")
                         .agg(F.count("*").alias("points")), max_km).checkpoint()

    present = places.select("aircraft", "cube", "around").distinct()
    crowded = (present.select("aircraft", F.explode("around").alias("cube")).distinct().groupBy("cube")
               .agg(F.count("*").alias("n")).where(F.col("n") >= min_aircraft).select("cube"))
    sparse = places.join(crowded, "cube", "left_anti")
    spot = ["latitude", "longitude"]
    met = (_near(places, sparse.select(*spot, "wide").distinct(), max_km)
           .groupBy("b.latitude", "b.longitude").agg(F.count_distinct("a.aircraft").alias("n"))
           .where(F.col("n") >= min_aircraft).select(*spot))
    busy = places.join(crowded, "cube", "left_semi").select(*places.columns).unionByName(
        sparse.join(met, spot).select(*places.columns)).checkpoint()

    cubes = busy.select("cube", "around").distinct()
    touching = (cubes.select(F.col("cube").alias("a"), F.explode("around").alias("b"))
                .join(cubes.select(F.col("cube").alias("b")), "b").select("a", "b"))
    label = lambda table, name, links: table.join(
        connected_components(links), F.col(name) == F.col("node"), "left").withColumn(
        "cluster", F.coalesce("component", name)).drop("node", "component")
    grouped = label(busy, "cube", touching).checkpoint()
    apart = grouped.select(*spot, "wide", "cluster").distinct()
    bridges = _near(apart, apart, max_km).where("a.cluster < b.cluster").select(
        F.col("a.cluster").alias("a"), F.col("b.cluster").alias("b")).distinct()
    return (label(grouped.withColumnRenamed("cluster", "part"), "part", bridges)
            .select("aircraft", *spot, "points", "cluster"))


def cluster_extents(busy: DataFrame) -> DataFrame:
    """Size and bounds of every cluster of ``busy_places``."""
    return busy.groupBy("cluster").agg(
        F.sum("points").alias("points"), F.count_distinct("aircraft").alias("aircraft"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude")).drop("cluster")
