"""Stations compared with their neighbours, and means that follow changed files."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.operators import neighbours
from frostline.plans import climate
from frostline.sources.ghcnd import parse_stations, station_names
from frostline.sources.refresh import refresh_yearly_means
from frostline.sources.tables import open_table, read_raw

from .conftest import bag_of_rows, close_rows, duck_views

OBS = "station_id string, element string, date date, value int"
PLACES = "station_id string, latitude double, longitude double"


def _distance(a, b):
    (la, lo), (ma, mo) = np.radians(a), np.radians(b)
    h = np.sin((ma - la) / 2) ** 2 + np.cos(la) * np.cos(ma) * np.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(h))


def test_correlations_match_all_pairs(spark):
    """Made-up stations near the 180th meridian and a pole, one of them constant."""
    rng, days = random.Random(1), [date(1999, 1, 1) + timedelta(i) for i in range(1500)]
    places = {f"S{i}": (rng.uniform(60, 89), rng.choice([-179, 179, 170]) + rng.uniform(-1, 1)) for i in range(14)}
    common, series = {d: rng.gauss(0, 30) for d in days}, {}
    for i, s in enumerate(places):
        own = [d for d in days if rng.random() < .6]
        series[s] = {d: 100 if s == "S3" else int(common[d] * (i % 4) + rng.gauss(0, 40)) for d in own}
    obs = spark.createDataFrame([(s, "TMAX", d, v) for s, own in series.items() for d, v in own.items()], OBS)
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()] + [("S1", 95.0, 0.0), ("S2", None, 1.0)], PLACES)
    anomaly = {}
    for s, own in series.items():
        by_day = {}
        for d, v in own.items():
            by_day.setdefault(d.timetuple().tm_yday, []).append(v / 10)
        anomaly[s] = {d: v / 10 - np.mean(by_day[d.timetuple().tm_yday]) for d, v in own.items()}
    expected = set()
    for a in places:
        found = []
        for b in places:
            shared = sorted(anomaly[a].keys() & anomaly[b].keys())
            x, y = (np.array([anomaly[s][d] for d in shared]) for s in (a, b))
            if a != b and _distance(places[a], places[b]) <= 900 and len(shared) >= 500 and x.std() > 1e-9 < y.std():
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), b, len(shared)))
        expected |= {(a, b, n, -r) for r, b, n in sorted(found)[:3]}
    got = neighbours.correlated_stations(obs, stations, max_km=900, min_days=500, k=3).collect()
    assert len(got) > 20 and {(r["station_id"], r["reference_id"], r["days"], round(r["correlation"], 6) + 0.0)
                              for r in got} == expected


def _divided(values, min_days, least):
    """Stretch lengths by trying every cut with the plain formula."""
    n, v = len(values), np.var(values)
    cuts = [(k * (n - k) / n * (values[k:].mean() - values[:k].mean()) ** 2 / v, -k)
            for k in range(min_days, n - min_days + 1)] if v > 0 else []
    if not cuts or max(cuts)[0] < least:
        return [n]
    k = -max(cuts)[1]
    return _divided(values[:k], min_days, least) + _divided(values[k:], min_days, least)


def test_breaks_match_the_plain_formula(spark):
    """A made-up station moves twice; its two neighbours stay."""
    rng = np.random.default_rng(5)
    days = [date(2001, 1, 1) + timedelta(int(i)) for i in range(900)]
    steps = np.repeat([0, 60, -40], 300)
    values = {"A": (rng.normal(0, 20, 900) + steps).astype(int), "B": rng.normal(0, 20, 900).astype(int),
              "C": rng.normal(0, 20, 900).astype(int), "FAR": np.zeros(900, dtype=int)}
    obs = spark.createDataFrame([(s, "TMAX", d, int(v)) for s, own in values.items() for d, v in zip(days, own)], OBS)
    stations = spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 1.0), ("C", 1.0, 3.0), ("FAR", -70.0, 9.0)], PLACES)
    doy = np.array([d.timetuple().tm_yday for d in days])
    anomaly = {s: v / 10 - np.array([v[doy == d].mean() / 10 for d in doy]) for s, v in values.items()}
    got = {}
    for r in neighbours.station_breaks(obs, stations, min_days=50).orderBy("start_date").collect():
        got.setdefault(r["station_id"], []).append(r)
    assert got.keys() == {"A", "B", "C"} and len(got["A"]) >= 3
    for s, rows in got.items():
        difference = anomaly[s] - sum(anomaly[o] for o in "ABC" if o != s) / 2
        assert [r["days"] for r in rows] == _divided(difference, 50, 10)
        assert rows[0]["shift"] is None and rows[0]["start_date"] == days[0] and rows[-1]["end_date"] == days[-1]
        at = 0
        for before, r in zip([None, *rows], rows):
            assert r["mean_difference"] == pytest.approx(difference[at:at + r["days"]].mean())
            assert before is None or r["shift"] == pytest.approx(r["mean_difference"] - before["mean_difference"])
            at += r["days"]


def test_means_follow_changed_files(spark, data_root, tmp_path):
    data_dir, store = os.path.join(data_root, "odd"), str(tmp_path / "store")
    lines = read_raw(spark, data_dir, "dly_lines").select("file_name", "line")
    names = station_names(parse_stations(read_raw(spark, data_dir, "station_lines")))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    gone, new, fewer, more = (F.col("file_name") == f for f in files[:4])
    half = F.crc32("line") % 2 == 0
    before = lines.where(~new & ~(fewer & half)).union(lines.where(more & half)).union(
        lines.where(gone).select(F.lit("surplus"), "line"))
    refresh_yearly_means(before, names, store)
    first = {r[0] for r in open_table(spark, store).select("file_name").distinct().collect()}
    assert first == {*files, "surplus"} - {files[1]}
    expected = bag_of_rows(duck_views(data_dir).execute(climate.YEARLY_MEAN_TEMPERATURES_SQL).fetchall())
    for _ in range(2):
        got = bag_of_rows(refresh_yearly_means(lines, names, store).collect())
        assert close_rows(got, expected)
    assert refresh_yearly_means(lines.limit(0), names, store).count() == 0
