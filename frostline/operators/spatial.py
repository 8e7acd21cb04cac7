"""Spatial operators: nearest station across networks and k-means regions.

Nearest neighbours are found without comparing every pair. Points and
stations are placed on the unit sphere (x, y, z) and bucketed into a cubic
grid; each point is compared only with stations in its own and the 26
neighbouring cells. A station outside that block is at least one cell edge
away (straight-line), so the best candidate is certain when it is closer
than that. Points not yet certain move on to a grid twice as coarse; the
coarsest grid (edge 2, the sphere's diameter) holds everything, which makes
the search exact for isolated points too. Each round's leftovers are
checkpointed, so the lineage stays short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from frostline.session import shared_dir

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cells(lat: str, lon: str, size: float):
    x, y, z = unit_vector(lat, lon)
    return [F.floor(c / F.lit(size)).alias(n) for c, n in zip((x, y, z), ("_cx", "_cy", "_cz"))]


def nearest_station(points: DataFrame, stations: DataFrame, keys: list[str],
                    station_id: str = "station_id", out_id: str = "nearest_id",
                    radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each point (``keys`` plus latitude, longitude), the station at the
    smallest great-circle distance, ties to the smaller id.

    Returns ``keys``, latitude, longitude, ``out_id`` and ``distance_km``
    for every distinct point with both coordinates.
    """
    spark = points.sparkSession
    shared_dir(spark)
    cand = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(F.col(station_id).alias("_sid"), F.col("latitude").alias("_slat"),
                    F.col("longitude").alias("_slon"))
            .distinct().checkpoint(eager=True))
    total = cand.count()
    pending = (points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select(*keys, "latitude", "longitude").distinct())
    point_cols = [*keys, "latitude", "longitude"]
    schema_cols = [*point_cols, out_id, "distance_km"]
    if total == 0:
        return pending.select(*point_cols, F.lit(None).cast("string").alias(out_id),
                              F.lit(None).cast("double").alias("distance_km")).limit(0)
    # Start near the typical spacing of the stations on the unit sphere.
    size = min(2.0, max(1e-4, 2 * math.sqrt(4 * math.pi / total)))
    found: list[DataFrame] = []
    while True:
        final = size >= 2.0
        grid = cand.select("*", *_cells("_slat", "_slon", size))
        probe = pending.select("*", *_cells("latitude", "longitude", size)).select(
            "*", F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                                     for a, b, c in _OFFSETS])).alias("_o"))
        probe = probe.select(*keys, "latitude", "longitude",
                             (F.col("_cx") + F.col("_o")[0]).alias("_cx"),
                             (F.col("_cy") + F.col("_o")[1]).alias("_cy"),
                             (F.col("_cz") + F.col("_o")[2]).alias("_cz"))
        dist = haversine_km("latitude", "longitude", "_slat", "_slon", radius)
        best = (probe.join(grid, ["_cx", "_cy", "_cz"])
                .groupBy(*keys, "latitude", "longitude")
                .agg(F.min(F.struct(dist.alias("d"), F.col("_sid").alias("id"))).alias("_b")))
        bound = 2 * radius * math.asin(min(1.0, size / 2))
        done = best if final else best.where(F.col("_b.d") < bound)
        done = done.select(*point_cols, F.col("_b.id").alias(out_id),
                           F.col("_b.d").alias("distance_km")).checkpoint(eager=True)
        found.append(done)
        if final:
            break
        pending = (pending.join(done.select(*point_cols), point_cols, "left_anti")
                   .checkpoint(eager=True))
        if pending.isEmpty():
            break
        size = min(2.0, size * 2)
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(*schema_cols)


def station_kmeans(points: DataFrame, k: int = 8, max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means on (latitude, longitude) as plain 2-D points.

    Start centres are the first ``k`` points by id. Each round assigns every
    point to its nearest centre (squared Euclidean, ties to the lower index),
    then moves each centre to the mean of its points (an empty cluster keeps
    its centre), until no assignment changes or ``max_rounds`` rounds ran.
    The ``k`` centres travel to the executors as literals; only ``k``
    means per round come back to the Spark driver.
    """
    shared_dir(points.sparkSession)
    pts = (points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("station_id", "latitude", "longitude").distinct()
           .checkpoint(eager=True))
    starts = (pts.orderBy("station_id", "latitude", "longitude").limit(k)
              .select("latitude", "longitude").collect())
    centres = [(float(r[0]), float(r[1])) for r in starts]
    if not centres:
        return pts.select("station_id", F.lit(0).alias("cluster"),
                          F.col("latitude").alias("centre_latitude"),
                          F.col("longitude").alias("centre_longitude")).limit(0)

    def assign(cs):
        arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                        for i, (a, b) in enumerate(cs)])
        scored = F.transform(arr, lambda c: F.struct(
            (F.pow(F.col("latitude") - c["a"], 2) + F.pow(F.col("longitude") - c["b"], 2))
            .alias("d"), c["i"].alias("i")))
        return F.array_min(scored)["i"]

    previous = None
    for _ in range(max_rounds):
        current = assign(centres)
        changed = (F.lit(1) if previous is None
                   else F.when(assign(previous) != current, 1).otherwise(0))
        rows = (pts.select(current.alias("c"), "latitude", "longitude", changed.alias("ch"))
                .groupBy("c").agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("b"),
                                  F.sum("ch").alias("ch"))
                .collect())
        moved = list(centres)
        for r in rows:
            moved[r["c"]] = (float(r["a"]), float(r["b"]))
        n_changed = sum(int(r["ch"]) for r in rows)
        previous, centres = centres, moved
        if n_changed == 0:
            break
    final = assign(previous)
    table = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in centres])
    return pts.select("station_id", final.cast("int").alias("cluster")).select(
        "station_id", "cluster", table[F.col("cluster")]["a"].alias("centre_latitude"),
        table[F.col("cluster")]["b"].alias("centre_longitude"))
