"""Small hand-worked cases for jobs whose rows follow from a few lines."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from frostline.functions.parsing import drop_trailing_cr
from frostline.functions.text import text_lines
from frostline.operators import aviation, frost, stations


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_unicode_separators_stay_inside_lines(spark, end):
    df = spark.createDataFrame([(f"x\n{end}",), ("x\n",)], "text string")
    got = [r[0] for r in df.select(text_lines("text")).collect()]
    assert got == [["x", end], ["x"]]


def test_one_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "line string")
    assert [r[0] for r in df.select(drop_trailing_cr("line")).collect()] == ["a\r", "a", "a\r\n"]


def test_means_survive_extreme_readings(spark):
    obs = spark.createDataFrame([(1, date(2024, 1, 1), 1e40), (1, date(2024, 1, 1), 3.0)],
                                "station_id int, date date, temperature double")
    assert frost.hourly_daily_temperature_stats(obs).first()["mean_temperature"] == 5e39


def test_frost_season_crosses_new_year(spark):
    rows = [(1, date(2023, 6, 30), 1), (1, date(2023, 7, 1), 1), (1, date(2024, 2, 1), 1),
            (1, date(2024, 3, 1), 0), (2, date(2024, 12, 31), 1)]
    flags = spark.createDataFrame(rows, "station_id int, date date, frost int")
    got = {tuple(r) for r in frost.frost_season_length(flags).collect()}
    assert got == {(1, 2022, date(2023, 6, 30), date(2023, 6, 30), 0),
                   (1, 2023, date(2023, 7, 1), date(2024, 2, 1), 215),
                   (2, 2024, date(2024, 12, 31), date(2024, 12, 31), 0)}


def test_receiver_coverage_counts_all_messages(spark):
    rows = [("a", "3", "X", date(2022, 12, 1), 5), ("a", "1", "X", date(2022, 12, 1), 5),
            ("a", "3", None, date(2022, 12, 1), 5), ("a", "2", "Y", date(2022, 12, 1), 5),
            ("a", "3", "X", None, 5)]
    messages = spark.createDataFrame(
        rows, "file_name string, msg_type string, aircraft string, msg_date date, msg_hour int")
    assert [tuple(r) for r in aviation.receiver_hourly_coverage(messages).collect()] == [
        ("a", datetime(2022, 12, 1, 5), 4, 2, 0.5)]


def test_station_by_name_takes_wildcards_literally(spark):
    rows = [("A", "ST. JOHN'S_5%"), ("B", "ST. JOHN'S-55"), ("C", None)]
    place = {c: F.lit(1.0) for c in ("latitude", "longitude", "elevation")}
    df = spark.createDataFrame(rows, "station_id string, name string").withColumns(place)
    got = stations.station_by_name(df, "ST. JOHN'S_5%")
    assert [r["station_id"] for r in got.collect()] == ["A"]


def test_stations_in_country_are_numbered_by_name(spark):
    rows = [("G2", "B", "GM"), ("G1", "B", "GM"), ("G3", None, "GM"), ("G4", "A", "GM"), ("F1", "A", "FR"), ("X", "A", None)]
    place = {c: F.lit(1.0) for c in ("latitude", "longitude", "elevation")}
    df = spark.createDataFrame(rows, "station_id string, name string, country_code string").withColumns(place)
    got = {r["station_id"]: r["position"] for r in stations.stations_in_country(df, "GM").collect()}
    assert [s for s, _ in sorted(got.items(), key=lambda item: item[1])] == ["G4", "G1", "G2", "G3"]
    assert len(set(got.values())) == 4


def test_station_locations_need_both_coordinates(spark):
    df = spark.createDataFrame([(1, 9.0, 50.0), (1, 9.0, 50.0), (1, 9.5, 50.0), (2, None, 50.0), (3, 9.0, None)],
                               "station_id int, longitude double, latitude double")
    assert sorted(map(tuple, frost.station_locations(df).collect())) == [(1, 9.0, 50.0), (1, 9.5, 50.0)]


def test_frost_day_histogram_counts_stations_of_one_year(spark):
    df = spark.createDataFrame([(1, 2024, 7), (2, 2024, 7), (3, 2024, 0), (4, 2023, 7)],
                               "station_id int, year int, frost_days int")
    assert sorted(map(tuple, frost.frost_day_histogram(df, 2024).collect())) == [(0, 1), (7, 2)]


def test_frost_rolling_means_span_rows_not_years(spark):
    years = [*range(1990, 2000), *range(2005, 2017)]  # 22 rows with a gap
    df = spark.createDataFrame([(s, y, i) for s in (1, 2) for i, y in enumerate(years)],
                               "station_id int, year int, frost_days int")
    found = spark.createDataFrame([(1,), (1,)], "station_id int")
    got = sorted(map(tuple, frost.frost_rolling_means(df, found).collect()))
    mean = lambda i, n: sum(range(max(0, i - n + 1), i + 1)) / min(i + 1, n)
    assert got == [(1, y, i, mean(i, 5), mean(i, 20)) for i, y in enumerate(years)]
