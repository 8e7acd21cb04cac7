"""Hand-worked cases for record quality, stored tables and the frost forecast."""

from __future__ import annotations

import os
from datetime import date, timedelta

from frostline.operators import forecast, records
from frostline.plans import archives, climate, hourly
from frostline.session import output_root
from frostline.sources.tables import open_table, write_table

DAY = date(2001, 1, 1)


def test_the_earliest_of_equal_gaps_is_reported(spark):
    days = [0, 0, 3, 4, 7]
    obs = spark.createDataFrame([("A", "TMAX", DAY + timedelta(d)) for d in days] + [("B", "TMAX", DAY)],
                                "station_id string, element string, date date")
    got = {tuple(r) for r in records.station_gaps(obs).collect()}
    assert got == {("A", "TMAX", DAY, DAY + timedelta(7), 4, 2, DAY + timedelta(1)),
                   ("B", "TMAX", DAY, DAY, 0, 0, None)}


def test_rejections_look_only_at_what_is_left(spark):
    rows = [("A", "TMAX", 10, " ", None), ("A", "TMAX", 10, " ", None), ("A", "TMAX", 5, "X", "flagged"),
            ("A", "TMIN", 9, " ", None), ("B", "TMAX", 10, " ", "conflicting"),
            ("B", "TMAX", 11, " ", "conflicting"), ("B", "TMIN", 20, " ", None),
            ("C", "TMAX", 1, " ", "inverted"), ("C", "TMIN", 2, " ", "inverted"), ("C", "PRCP", 0, " ", None)]
    df = spark.createDataFrame([(*r, DAY) for r in rows],
                               "station_id string, element string, value int, quality_flag string, "
                               "expected string, date date")
    got = records.check_observations(df).collect()
    assert len(got) == len(rows) and all(r["reason"] == r["expected"] for r in got)


def test_a_constant_offset_leaves_anomalies_alone(spark):
    def anomalies(offset):
        obs = [("GM1", "TMAX", date(y, 1, 1), 10 * y % 70 + offset) for y in range(1990, 2023)]
        return records.country_temperature_anomalies(
            spark.createDataFrame(obs, "station_id string, element string, date date, value int"),
            spark.createDataFrame([("GM", "Z"), ("GM", "A")], "country_code string, country_name string"))
    plain, shifted = ({r["year"]: r for r in anomalies(o).collect()} for o in (0, 500))
    assert len(plain) == 33 and {r["country_name"] for r in plain.values()} == {"A"}
    assert all(abs(plain[y]["anomaly"] - shifted[y]["anomaly"]) < 1e-9 for y in plain)


def test_open_frames_survive_a_new_version(spark):
    path = f"{output_root(spark, 'versions')}/t"
    assert open_table(spark, path) is None
    write_table(spark.range(3), path)
    before = open_table(spark, path)
    write_table(spark.range(5), path)
    assert (before.count(), open_table(spark, path).count()) == (3, 5)


def test_stored_archives_open_in_another_session(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    climate.load_climate_archive(spark, data_dir)
    hourly.load_hourly_archive(spark, data_dir)
    other = spark.newSession()
    report = {r["table_name"]: r for r in archives.open_loaded_archives(other, data_dir).collect()}
    assert list(report) == list(archives.STORED_TABLES)
    for name, row in report.items():
        table = other.table(name)
        assert (table.count(), table.columns) == (row["rows"], row["column_names"])
    assert report["stations"]["rows"] == climate.stations_sorted_by_name(spark, data_dir).count()


def test_frost_forecast_beats_the_constant_one(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = hourly.frost_forecast(spark, data_dir).collect()
    assert rows and len({r["date"].year for r in rows}) == 1 and all(0 <= r["probability"] <= 1 for r in rows)
    error = open_table(spark, f"{output_root(spark, data_dir)}/frost_forecast_error").first()
    assert error["days"] == len(rows) and error["model_error"] < error["constant_error"]


def test_frost_forecast_without_earlier_years(spark):
    days = spark.createDataFrame([(1, DAY, -1.0), (1, DAY + timedelta(1), 1.0), (1, DAY + timedelta(3), 1.0)],
                                 "station_id int, date date, max_temperature double")
    targets = forecast.forecast_targets(days)
    assert [(r["warmth"], r["frost"]) for r in targets.collect()] == [(-1, 0)]
    model = forecast.learn_frost_model(targets.where("year < 2001"))
    assert forecast.forecast_frost(targets, model).count() == 0
