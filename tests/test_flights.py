"""Flights and the streams of receiver messages, on log lines made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from frostline.operators import flights as operators
from frostline.plans import flights
from frostline.sources.adsb import parse_adsb_messages
from frostline.streaming import aircraft

from .conftest import bag_of_rows, close_rows

LINES = "file_name string, line_no long, line string"
T = datetime(2022, 12, 1)


def message(kind=3, aircraft="A1", time=T, callsign="", altitude="", lat="", lon="", ground="0"):
    date, clock = f"{time:%Y/%m/%d}", f"{time:%H:%M:%S.%f}"[:12]
    return f"MSG,{kind},1,1,{aircraft},1,{date},{clock},{date},{clock},{callsign},{altitude},,,{lat},{lon},,,0,0,0,{ground}"


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_odd_line_ends_make_dates_and_times_invalid(spark, end):
    lines = [message().replace("2022/12/01,00:", f"2022/12/01{end},00:", 1), message().replace("00.000", f"00.000{end}", 1),
             "MSG,3,1,1,A,1,2022/12/01,0130" + end]
    rows = parse_adsb_messages(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], LINES)).collect()
    assert [(r["msg_date"], r["msg_time"]) for r in rows] == [(None, None), (T.date(), None), (T.date(), None)]


def test_flight_log_of_two_sessions(spark):
    rows = [message(4, callsign="B", time=T), message(1, callsign="A", time=T),
            message(altitude=500, lat=0, lon=0, time=T + timedelta(minutes=10)),
            message(altitude="x", lat=0, lon=1, time=T + timedelta(minutes=30)),
            message(altitude=9000, lat=5, lon=5, time=T + timedelta(minutes=31), ground="-1"),
            message(lat=1, lon=1, time=T + timedelta(hours=3)), message(4, "A2"), message(lat=1, lon=1, aircraft="")]
    messages = parse_adsb_messages(spark.createDataFrame([("f", i, x) for i, x in enumerate(rows)], LINES),
                                   flight_fields=True)
    got = sorted(operators.flight_log(messages).collect())
    degree = 6371.0 * 3.141592653589793 / 180
    assert [tuple(r)[:-1] for r in got] == [
        ("A1", T, T + timedelta(minutes=31), "A", 500, 2, 0.0, 0.0, 0.0, 1.0),
        ("A1", T + timedelta(hours=3), T + timedelta(hours=3), None, None, 1, 1.0, 1.0, 1.0, 1.0)]
    assert got[0]["distance_km"] == pytest.approx(degree) and got[1]["distance_km"] == 0.0


def test_encounters_match_all_pairs(spark, tmp_path):
    """Aircraft crowd around the 180th meridian, a pole and a plain place."""
    rng, rows = random.Random(8), []
    for place in ((0.0, 180.0), (89.97, 0.0), (48.0, 11.0)):
        for _ in range(300):
            lon = place[1] + rng.uniform(-.1, .1) if place[0] < 80 else rng.uniform(-180, 180)
            rows.append(message(aircraft=rng.choice(["a1", "A1", *"bcdefgh"]), lat=round(place[0] + rng.uniform(-.1, .03), 4),
                                lon=round((lon + 180) % 360 - 180, 4), altitude=rng.choice([900, 1500, 2500, ""]),
                                time=T + timedelta(seconds=rng.randrange(20000), milliseconds=rng.randrange(1000))))
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(rows + rows[:50])], LINES)
    lines.write.parquet(str(tmp_path / "adsb_lines.parquet"))
    got = flights.aircraft_encounters(spark, str(tmp_path)).collect()
    db = duckdb.connect()
    db.execute(f"CREATE VIEW adsb_lines AS SELECT * FROM read_parquet('{tmp_path}/adsb_lines.parquet/*.parquet')")
    expected = db.execute(flights.AIRCRAFT_ENCOUNTERS_SQL).fetchall()
    assert len(got) > 9 and close_rows(bag_of_rows(got), bag_of_rows(expected))


def _land(spark, folder, files):
    for name, lines in files:
        spark.createDataFrame([(name, i, x) for i, x in enumerate(lines)], LINES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_hours_close_by_the_date_of_the_files(spark, tmp_path, files_per_batch):
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "checkpoint", "out"))
    run = lambda: aircraft.run_distinct_aircraft_stream(spark, landing, checkpoint, out, files_per_batch=files_per_batch)
    at = lambda day, hour, who: message(aircraft=who, time=datetime(2022, 12, day, hour))
    _land(spark, landing, [("rx1/2022-12-01.sbs", [at(1, 5, "A"), at(1, 23, "A"), at(1, 5, "A"), at(3, 7, "WRONG")]),
                           ("rx2/2022-12-01.sbs", [at(1, 5, "B"), message(aircraft="F", time=datetime(2032, 1, 1))])])
    run()
    assert aircraft.read_hourly_counts(spark, out).count() == 0
    _land(spark, landing, [("rx1/2022-12-02.sbs", [at(1, 23, "C"), at(1, 21, "C"), at(1, 20, "LATE"), at(1, 5, "LATE")])])
    run()
    run()
    emitted = [tuple(r) for r in aircraft.read_hourly_counts(spark, out).collect()]
    assert emitted == [(datetime(2022, 12, 1, 5), 2)]
    _land(spark, landing, [("rx1/2022-12-03.sbs", [at(3, 7, "A"), at(3, 7, "D")])])
    run()
    assert [tuple(r) for r in aircraft.read_hourly_counts(spark, out, ended=True).collect()] == emitted + [
        (datetime(2022, 12, 1, 21), 1), (datetime(2022, 12, 1, 23), 2), (datetime(2022, 12, 3, 7), 3),
        (datetime(2032, 1, 1), 1)]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_latest_positions_in_any_order(spark, tmp_path, order):
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "checkpoint", "out"))
    files = [("b", [message(lat=1, lon=1), message("3", "a1", lat=9, lon=9)]), ("a", [message(lat=2, lon=2)] * 2),
             ("c", [message(lat=3, lon=3, time=T - timedelta(days=9)), message(2, lat=4, lon=4, time=T + timedelta(1)),
                    message(lat="", lon=4, time=T + timedelta(1)), message(aircraft="OLD", lat=5, lon=5, time=T - timedelta(99))])]
    for i in order:
        _land(spark, landing, [files[i]])
        aircraft.run_latest_positions_stream(spark, landing, checkpoint, out)
        aircraft.run_latest_positions_stream(spark, landing, checkpoint, out)
    got = {tuple(r) for r in aircraft.read_latest_positions(spark, out).collect()}
    assert got == {("A1", T, 1.0, 1.0), ("a1", T, 9.0, 9.0), ("OLD", T - timedelta(99), 5.0, 5.0)}


def test_positions_are_judged_in_steps(spark):
    """A made-up aircraft moves 10 km a minute, with wrong reports in between."""
    at = lambda minute, lat, lon, who="A1": message(aircraft=who, lat=lat, lon=lon, time=T + timedelta(minutes=minute))
    rows = [at(58, 0, 0), at(59, 0, .1, "a1"), at(60, 9, 9), at(61, 0, .3), at(62, 95, 0), at(62, 0, .4), at(63, 5, 5),
            at(63, 0, .5), at(64, 0, .6), at(65, 20, 20), at(58, 0, 0)]
    messages = parse_adsb_messages(spark.createDataFrame([("f", i, x) for i, x in enumerate(rows)], LINES))
    got = {r["line_no"]: r["reason"] for r in operators.check_positions(messages).collect()}
    assert got == {**dict.fromkeys(range(len(rows))), 2: "jump", 4: "invalid", 6: "conflicting", 7: "conflicting"}
