"""Checks for jobs without reference SQL: brute-force recomputation, exact
round trips, error bounds of the sketches, and restart behaviour of the
resumable and streaming loads. Inputs are built here or read from sf0.01."""

from __future__ import annotations

import math
import os
import random
import sys
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.operators import aviation, bags, spatial, text
from frostline.plans import aviation as aviation_jobs
from frostline.plans import climate, hourly
from frostline.plans import text as text_jobs
from frostline.sources.ghcnd import parse_daily_obs
from frostline.sources.tables import read_raw
from frostline.streaming.daily_files import read_observations, run_daily_files_stream

from .conftest import bag_of_rows


def _bags(spark, rows):
    return spark.createDataFrame(rows, "bag string, value bigint")


def test_exact_product_matches_python(spark):
    sys.set_int_max_str_digits(0)
    rng = random.Random(7)
    rows = ([("big", rng.randint(-10**6, 10**6)) for _ in range(3000)]
            + [("zero", 5), ("zero", 0), ("zero", None), ("nulls", None)]
            + [("rep", 3)] * 500 + [("neg", -2), ("neg", 3)])
    df = _bags(spark, rows).repartition(7)
    got = {r["bag"]: (r["product"], r["digits"]) for r in bags.exact_product(df).collect()}
    expected = {}
    for bag in {b for b, _ in rows}:
        p = 1
        for b, v in rows:
            if b == bag and v is not None:
                p *= v
        expected[bag] = (str(p), len(str(abs(p))))
    assert got == expected


def test_sample_is_exact_size_submultiset_and_stable(spark):
    rows = [("left", i % 37) for i in range(2000)] + [("right", None)] * 5 + [("right", 1)]
    df = _bags(spark, rows)
    a = [tuple(r) for r in bags.sample_fixed_size(df.repartition(3), 25, seed=11).collect()]
    b = [tuple(r) for r in bags.sample_fixed_size(df.repartition(11), 25, seed=11).collect()]
    assert len(a) == 25 and Counter(a) == Counter(b)
    assert not Counter(a) - Counter(rows)
    small = bags.sample_fixed_size(_bags(spark, rows[:4]), 10, seed=1).collect()
    assert Counter(tuple(r) for r in small) == Counter(rows[:4])


def test_sample_gives_every_row_the_same_chance(spark):
    # 100 copies of 'a' and 100 distinct values: about half the picks are 'a'.
    rows = [("x", 0)] * 100 + [("x", i) for i in range(1, 101)]
    df = _bags(spark, rows)
    picks = Counter()
    for seed in range(40):
        picks.update(r["value"] == 0 for r in bags.sample_fixed_size(df, 10, seed=seed).collect())
    share = picks[True] / (picks[True] + picks[False])
    assert 0.38 < share < 0.62


def test_preview_rows_are_input_rows(spark):
    rows = [("left", i) for i in range(20)]
    got = [tuple(r) for r in bags.preview_rows(_bags(spark, rows), 5).collect()]
    assert len(got) == 5 and not Counter(got) - Counter(rows)


def _kmeans_reference(points, k, rounds=50):
    pts = sorted(points)
    xy = np.array([[p[1], p[2]] for p in pts])
    centres = xy[:k].copy()
    prev = None
    for _ in range(rounds):
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for c in range(len(centres)):
            if (assign == c).any():
                centres[c] = xy[assign == c].mean(axis=0)
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    return {p[0]: (int(a), *centres[a]) for p, a in zip(pts, assign)}


def test_kmeans_matches_numpy(spark):
    rng = random.Random(3)
    pts = [(f"S{i:04d}", rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(300)]
    df = spark.createDataFrame(pts, "station_id string, latitude double, longitude double")
    got = {r["station_id"]: (r["cluster"], r["centre_latitude"], r["centre_longitude"])
           for r in spatial.station_kmeans(df, k=6).collect()}
    ref = _kmeans_reference(pts, 6)
    assert {s: g[0] for s, g in got.items()} == {s: r[0] for s, r in ref.items()}
    for s in got:
        assert got[s][1] == pytest.approx(ref[s][1]) and got[s][2] == pytest.approx(ref[s][2])


def test_nearest_station_matches_brute_force(spark):
    rng = random.Random(5)
    daily = [(f"D{i:04d}", rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(400)]
    daily += [("D9999", 10.0, 10.0), ("D0000X", 10.0, 10.0)]  # a tie at one location
    points = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)] + [(999, 10.0, 10.0)]
    d_df = spark.createDataFrame(daily, "station_id string, latitude double, longitude double")
    p_df = spark.createDataFrame(points, "station_id int, latitude double, longitude double")
    got = {r["station_id"]: (r["nearest_id"], r["distance_km"])
           for r in spatial.nearest_station(p_df, d_df, ["station_id"]).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for sid, lat, lon in points:
        best = min((hav(lat, lon, dl, dn), did) for did, dl, dn in daily)
        assert got[sid][0] == best[1]
        assert got[sid][1] == pytest.approx(best[0], abs=1e-6)


def test_approx_distinct_aircraft_within_bounds(spark, sf001):
    exact = {r["slot"]: r["aircraft"] for r in
             aviation_jobs.distinct_aircraft_per_hour(spark, sf001).collect()}
    approx = {r["slot"]: r["aircraft_estimate"] for r in
              aviation_jobs.approx_distinct_aircraft_per_hour(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for slot, n in exact.items():
        if n <= 100:
            assert approx[slot] == n
        else:
            assert abs(approx[slot] - n) <= 0.05 * n


def test_approx_distinct_words_within_two_percent(spark, sf001):
    exact = text_jobs.word_frequency(spark, sf001).count()
    est = text_jobs.approx_distinct_words(spark, sf001).first()["words_estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_words_guarantees(spark, sf001):
    freq = {r["word"]: r["count"] for r in text_jobs.word_frequency(spark, sf001).collect()}
    n = sum(freq.values())
    got = {r["word"]: r["count_estimate"] for r in text_jobs.approx_top_words(spark, sf001).collect()}
    for word, c in freq.items():
        if c >= 0.001 * n:
            assert word in got
    for word, est in got.items():
        assert freq[word] >= 0.0005 * n
        assert abs(est - freq[word]) <= 0.0001 * n


def test_heavy_hitter_summary_on_skewed_text(spark):
    # One word makes up a third of all tokens; many rare words follow.
    rows = [("the " * 50 + " ".join(f"w{i}x{j}" for j in range(100)),) for i in range(300)]
    lines = spark.createDataFrame(rows, "value string").repartition(6)
    got = {r["word"]: r["count_estimate"] for r in text.approx_top_words(lines).collect()}
    assert set(got) == {"the"} and got["the"] == 15000


def test_tmax_quantiles_rank_condition(spark, sf001):
    obs = parse_daily_obs(read_raw(spark, sf001, "dly_lines"), elements=["TMAX"])
    samples = {}
    for r in obs.select("station_id", (F.col("value") / 10).alias("v")).collect():
        samples.setdefault(r["station_id"], []).append(r["v"])
    for r in climate.approx_tmax_quantiles(spark, sf001).collect():
        values = sorted(samples[r["station_id"]])
        n = len(values)
        assert r["count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_entity_tracks_match_pandas(spark, sf001):
    pts = aviation_jobs.ingest_track_points(spark, sf001).toPandas()
    pts = pts.sort_values(["file_name", "line_no"])
    expected = {a: list(zip(g["longitude"], g["latitude"])) for a, g in pts.groupby("aircraft")}
    got = {r["aircraft"]: [(p["lon"], p["lat"]) for p in r["points"]]
           for r in aviation_jobs.entity_tracks(spark, sf001).collect()}
    assert got == expected


def test_frost_regression_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    yearly = hourly.yearly_frost_days(spark, d).toPandas()
    st = hourly.ingest_hourly_stations(spark, d).toPandas()
    st = st[["station_id", "elevation", "latitude"]].dropna().drop_duplicates()
    rows = yearly.merge(st, on="station_id")
    got = hourly.frost_days_regression(spark, d).first()
    assert got["rows"] == len(rows)
    if len(rows) >= 3:
        x = np.column_stack([np.ones(len(rows)), rows["elevation"], rows["latitude"]])
        coef, *_ = np.linalg.lstsq(x, rows["frost_days"].astype(float), rcond=None)
        assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert got["b_elevation"] == pytest.approx(coef[1], rel=1e-6, abs=1e-9)
        assert got["b_latitude"] == pytest.approx(coef[2], rel=1e-6, abs=1e-6)


def test_station_sorted_write_is_clustered(spark, sf001):
    out = climate.write_station_sorted(spark, sf001)
    files = (out.withColumn("_f", F.input_file_name()).groupBy("_f")
             .agg(F.min("station_id").alias("lo"), F.max("station_id").alias("hi")).collect())
    spans = sorted((r["lo"], r["hi"]) for r in files)
    for (lo1, hi1), (lo2, _) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    rows = spark.read.parquet(out.inputFiles()[0]).collect()
    keys = [(r["station_id"], r["element"], r["date"]) for r in rows]
    assert keys == sorted(keys)


def _write_landing(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_daily_stream_survives_restart(spark, sf001):
    raw = read_raw(spark, sf001, "dly_lines").select("file_name", "line")
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    run = tempfile.mkdtemp(prefix="daily-stream-")
    landing, ck, obs, bad = (f"{run}/{x}" for x in ("landing", "ck", "obs", "bad"))
    for name in names[:3]:
        raw.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
    run_daily_files_stream(spark, landing, ck, obs, bad)
    for name in names[3:]:
        raw.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
    run_daily_files_stream(spark, landing, ck, obs, bad)
    run_daily_files_stream(spark, landing, ck, obs, bad)
    assert bag_of_rows(read_observations(spark, obs).collect()) == bag_of_rows(
        parse_daily_obs(raw).collect())
