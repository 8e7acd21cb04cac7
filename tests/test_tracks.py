"""Clusters of made-up track points against all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.operators import tracks
from frostline.plans import flights
from frostline.session import output_root
from frostline.sources.tables import open_table


@pytest.mark.parametrize("max_km,min_aircraft", [(5, 3), (20, 2)])
def test_clusters_match_all_pairs(spark, max_km, min_aircraft):
    rng, rows = random.Random(max_km), []
    for lat, lon in [(50, 10), (50.2, 10.2), (0, 179.99), (89.99, 0)]:
        for _ in range(90):
            east = rng.uniform(-180, 180) if lat > 80 else (lon + rng.gauss(0, .12) + 180) % 360 - 180
            rows.append((rng.choice(["a", "A", "b", "C", "d"]), min(90.0, lat + rng.gauss(0, .1)), east))
    rows += rows[:20] + [("", 50.0, 10.0), ("e", 95.0, 10.0), (None, 50.0, 10.0)]
    valid = [(a.upper(), la, lo) for a, la, lo in rows if a and la <= 90]
    la, lo = np.radians(np.array([r[1:] for r in valid])).T
    h = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
    near = 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= max_km
    names = np.array([r[0] for r in valid])
    busy = [i for i in range(len(valid)) if len(set(names[near[i]])) >= min_aircraft]
    waiting, expected = set(busy), []
    while waiting:
        cluster, edge = set(), {waiting.pop()}
        while edge:
            cluster |= edge
            edge = {j for i in edge for j in np.flatnonzero(near[i]) if j in waiting}
            waiting -= edge
        own = [valid[i] for i in cluster]
        expected.append((len(own), len({r[0] for r in own}), min(r[1] for r in own), max(r[1] for r in own),
                         min(r[2] for r in own), max(r[2] for r in own)))
    points = spark.createDataFrame(rows, "aircraft string, latitude double, longitude double")
    got = tracks.cluster_extents(tracks.busy_places(points, max_km, min_aircraft)).collect()
    assert len(expected) > 1 and sorted(map(tuple, got)) == sorted(expected)
    assert tracks.busy_places(points.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_places_add_up_to_the_clusters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = flights.track_clusters(spark, data_dir, max_km=500, min_aircraft=2).collect()
    stored = open_table(spark, f"{output_root(spark, data_dir)}/track_cluster_points")
    assert rows and stored.agg(F.sum("points")).first()[0] == sum(r["points"] for r in rows)
