"""Hand-checked cases on small inputs built here (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from frostline.operators import aviation, bags, daily, frost, text
from frostline.sources.adsb import parse_adsb_messages, parse_track_points
from frostline.sources.corpus import parse_lexicon, scan_corpus, scan_text_lines
from frostline.sources.ghcnd import malformed_daily_lines, parse_daily_obs, parse_stations
from frostline.sources.hourly import parse_hourly_obs, parse_hourly_stations

ADSB = [
    "MSG,3,1,1,AAA111,1,2022/12/03,07:05:00.000",
    "MSG,2,1,1,AAA111,1,2022/12/03,07:55:00.000",
    "MSG,3,1,1,BBB222,1,2022/12/03,0710",
    "MSG,3,1,1,AAA111,1,2022/12/03,08:00:00.000",
    "MSG,4,1,1,CCC333,1,2022/12/03,08:01:00.000",
    "MSG,3,1,1,,1,2022/12/03,08:02:00.000",
    "MSG,3,1,1,DDD444,1,2022/13/03,08:03:00.000",
    "MSG,3,1,1,EEE555,1,2022/12/03,",
    "MSG,3,1",
    "MSG,3,1,1,abc123,1,2022/12/3,07:10:00.000\r",
]


def lines_df(spark, lines, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_adsb_slots_and_days(spark):
    msgs = parse_adsb_messages(lines_df(spark, ADSB))
    per_hour = {r["slot"]: r["aircraft"]
                for r in aviation.distinct_aircraft_per_hour(msgs).collect()}
    # AAA111, BBB222 and the lower-case abc123 (a different id) at 07:00.
    assert per_hour == {dt.datetime(2022, 12, 3, 7): 3, dt.datetime(2022, 12, 3, 8): 1}
    per_day = aviation.distinct_aircraft_per_day(msgs).collect()
    assert [(r["day"], r["aircraft"]) for r in per_day] == [(dt.date(2022, 12, 3), 4)]


def test_adsb_fields(spark):
    rows = {r["line_no"]: r for r in parse_adsb_messages(lines_df(spark, ADSB)).collect()}
    assert 9 not in rows  # a short line gives no message
    assert rows[3]["msg_time"] == dt.datetime(2022, 12, 3, 7, 10)
    assert rows[6]["aircraft"] is None
    assert rows[7]["msg_date"] is None and rows[7]["msg_hour"] == 8
    assert rows[8]["msg_hour"] is None and rows[8]["msg_time"] is None
    assert rows[10]["msg_date"] == dt.date(2022, 12, 3) and rows[10]["msg_hour"] == 7


def test_flight_sessions_split_at_gaps(spark):
    times = ["00:00:00.000", "00:20:00.000", "00:50:00.000", "01:20:00.001", "03:00:00.000"]
    lines = [f"MSG,3,1,1,X,1,2022/12/01,{t}" for t in times] + ["MSG,3,1,1,X,1,2022/12/01,00:20:00.000"]
    sessions = sorted((r["session_start"], r["messages"]) for r in
                      aviation.aircraft_flight_sessions(
                          parse_adsb_messages(lines_df(spark, lines))).collect())
    # 30 minutes exactly keeps the session; 30 minutes and 1 ms splits it.
    assert sessions == [(dt.datetime(2022, 12, 1, 0, 0), 4),
                        (dt.datetime(2022, 12, 1, 1, 20, 0, 1000), 1),
                        (dt.datetime(2022, 12, 1, 3, 0), 1)]


def test_track_points_in_file_order(spark):
    lines = ["id,a,b,c,lat,lon", "X1,0,0,0,48.2,10.3", "X2 0 0 0 47.0 11.0", "",
             "X1, 0, 0, 0, 48.1, 10.1", "X1,0,0", "X3\t0\t0\t0\tn/a\t1.0"]
    points = parse_track_points(lines_df(spark, lines))
    tracks = {r["aircraft"]: [(p["lon"], p["lat"]) for p in r["points"]]
              for r in aviation.entity_tracks(points).collect()}
    assert tracks == {"X1": [(10.3, 48.2), (10.1, 48.1)], "X2": [(11.0, 47.0)]}
    lengths = {r["aircraft"]: r for r in aviation.track_length_km(points).collect()}
    assert lengths["X2"]["length_km"] == 0.0 and lengths["X2"]["points"] == 1
    assert lengths["X1"]["length_km"] == pytest.approx(_haversine(48.2, 10.3, 48.1, 10.1))


def _haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(math.sqrt(a))


PROSE = "Don't stop, don't!\n\nStop_it \U0001F600"


def test_text_statistics(spark):
    files = spark.createDataFrame([("corpus/a.txt", PROSE + "\r\n")], "path string, text string")
    lines = scan_text_lines(files)
    assert [r["value"] for r in lines.orderBy("line_no").collect()] == [
        "Don't stop, don't!", "", "Stop_it \U0001F600"]
    assert text.total_chars(lines).first()["chars"] == 27
    freq = text.char_frequency(lines)
    assert text.distinct_chars(freq).first()["distinct_chars"] == 15
    words = {r["word"]: r["count"] for r in text.word_frequency(lines).collect()}
    assert words == {"don": 2, "stop": 2, "t": 2, "it": 1, "\U0001F600": 1}
    top = [r["word"] for r in text.top_n(text.word_frequency(lines), "word", 2).collect()]
    assert top == ["don", "stop"]


def test_empty_and_break_only_documents(spark):
    files = spark.createDataFrame([("a", ""), ("b", "\n"), ("c", "x\r\ry")],
                                  "path string, text string")
    rows = sorted((r["path"], r["line_no"], r["value"]) for r in scan_text_lines(files).collect())
    assert rows == [("b", 1, ""), ("c", 1, "x"), ("c", 2, ""), ("c", 3, "y")]


def test_language_detection(spark):
    lexicon = spark.createDataFrame(
        [(s,) for s in ["English,the", "english,and", "english,die", "german,der",
                        "german,und", "german,die", "bad,line,here", " German , DER "]], "line string")
    docs = spark.createDataFrame(
        [("x/a.txt", "The cat and the dog."), ("x/b.txt", "Der Hund und die Katze"),
         ("x/c.txt", "die die die"), ("x/d.txt", "xyz")], "path string, text string")
    lex = parse_lexicon(lexicon)
    assert lex.count() == 6
    scores = text.language_scores(text.document_vocabulary(scan_corpus(docs)), lex)
    detected = {r["doc"]: (r["language"], r["score"])
                for r in text.detect_language(scores).collect()}
    assert detected == {"a.txt": ("english", 2), "b.txt": ("german", 3),
                        "c.txt": ("english", 1)}
    per_lang = [(r["rank"], r["language"], r["documents"]) for r in
                text.documents_per_language(text.detect_language(scores)).orderBy("rank").collect()]
    assert per_lang == [(1, "english", 2), (2, "german", 1)]


def _dly_line(prefix: str, values: list[int]) -> str:
    return prefix + "".join(f"{v:5d}   " for v in values)


def test_daily_unpivot(spark):
    values = [10 * d for d in range(1, 32)]
    values[1] = -9999
    line = _dly_line("ZZX00000001202401TMAX", values)
    assert len(line) == 269
    bad = _dly_line("ZZX00000001202402TMAX", values).replace("   40", "  4O ", 1)
    feb = _dly_line("ZZX00000001202402TMIN", values)
    raw = spark.createDataFrame([("ghcnd_all/ZZX00000001.dly", s) for s in [line, "", bad, feb]],
                                "file_name string, line string")
    jan = parse_daily_obs(raw).where("element = 'TMAX'")
    assert jan.count() == 30 and jan.agg(F.sum("value")).first()[0] == 4940
    # 2024 is a leap year: 29 February is read, 30 and 31 February are not.
    assert parse_daily_obs(raw).where("element = 'TMIN'").count() == 28
    assert malformed_daily_lines(raw).count() == 1


def test_station_elevation_sentinel(spark):
    lines = spark.createDataFrame(
        [("ZZX00000001  47.7000   10.3000  705.0    ALPHA",),
         ("ZZX00000002 -12.5000 -100.2500 -999.9    BETA",),
         ("ZZX00000002 -12.5000 -100.2500 -999.9    BETA",), ("ZZX00000003",)], "line string")
    rows = {r["station_id"]: r for r in parse_stations(lines).collect()}
    assert rows["ZZX00000002"]["elevation"] is None and rows["ZZX00000001"]["elevation"] == 705.0
    assert rows["ZZX00000003"]["name"] is None and rows["ZZX00000003"]["latitude"] is None
    assert len(rows) == 3


HOURLY = ["STATIONS_ID;MESS_DATUM;QN_9;TT_TU;RF_TU;eor",
          "   1;2024010100;    3;  -2.0;  90.0;eor",
          "   1;2024010112;    3;  -0.1;  85.0;eor",
          "   1;2024010200;    3;  -5.0;  90.0;eor",
          "   1;2024010212;    3;   0.0;  80.0;eor",
          "   1;2024010300;    3;-999.0;-999.0;eor",
          "   1;2024013125;    3;   1.0;  80.0;eor"]


def test_frost_days(spark):
    obs = parse_hourly_obs(lines_df(spark, HOURLY))
    assert obs.count() == 5  # the header and the hour-25 line give no row
    flags = frost.daily_frost_flags(obs)
    yearly = frost.yearly_frost_days(flags).collect()
    assert [(r["year"], r["frost_days"]) for r in yearly] == [(2024, 2)]
    stats = frost.hourly_daily_temperature_stats(obs)
    assert stats.count() == 2  # 3 January holds only the missing-value code


def test_hourly_station_duration(spark):
    def station(sid, a, b):
        return (f"{sid:06d}".ljust(6) + a.ljust(9) + b.ljust(9) + "123".rjust(16)
                + "47.7".rjust(13) + "10.3".rjust(8) + "Kempten".ljust(81) + "Bayern")
    lines = ["header", "-----", station(1, "19500401", "20110331"),
             station(2, "20110331", "19500401"), station(3, "", "20110331")]
    st = parse_hourly_stations(lines_df(spark, lines))
    dur = {r["station_id"]: (r["duration"], r["weight"])
           for r in frost.station_duration(st).collect()}
    assert dur == {1: (61, 372), 2: (-61, 6)}
    found = frost.station_search(st, ["KEMP", "zzz"]).collect()
    assert sorted(r["station_id"] for r in found) == [1, 2, 3]


def test_row_frames_ignore_gaps(spark):
    years = [y for y in range(2000, 2026) if y != 2010]
    series = spark.createDataFrame([("S", y, float(i + 1)) for i, y in enumerate(years)],
                                   "station_name string, year int, mean_tmax double")
    w = Window.partitionBy("station_name").orderBy("year")
    rows = series.select(
        "year", F.avg("mean_tmax").over(w.rowsBetween(-10, 10)).alias("w1"),
        F.avg("mean_tmax").over(w.rowsBetween(-9, 10)).alias("w2"),
        F.avg("mean_tmax").over(w.rowsBetween(-4, 0)).alias("w3a"),
        F.avg("mean_tmax").over(w.rowsBetween(-19, 0)).alias("w3b")).orderBy("year").collect()
    picks = [rows[0], rows[12], rows[24]]
    assert [r["w1"] for r in picks] == [6, 13, 20]
    assert [r["w2"] for r in picks] == [6, 13.5, 20.5]
    assert [r["w3a"] for r in picks] == [1, 11, 23]
    assert [r["w3b"] for r in picks] == [1, 7, 15.5]
    doy = spark.createDataFrame([("S", d, float(d)) for d in range(1, 26)],
                                "station_name string, day_of_year int, mean_tmax double")
    smooth = daily.day_of_year_tmax_smoothed(doy).orderBy("day_of_year").collect()
    assert [smooth[i]["smoothed"] for i in (0, 12, 24)] == [6, 13, 20]


def test_integer_bags(spark):
    left = [("left", v) for v in range(1, 101)]
    right = [("right", v) for v in range(50, 151)]
    df = spark.createDataFrame(left + right, "bag string, value bigint")
    assert sorted(r[0] for r in bags.set_intersect(df).collect()) == list(range(50, 101))
    assert bags.set_union(df).count() == 150
    diff = bags.set_difference(df)
    assert diff.where("direction = 'left_minus_right'").count() == 49
    assert diff.where("direction = 'right_minus_left'").count() == 50
    assert sorted(r["value"] for r in bags.filter_divisible(df.where("bag = 'left'")).collect()) == [35, 70]
    rs = {r["bag"]: r["reciprocal_sum"] for r in bags.reciprocal_sum(df).collect()}
    assert rs["left"] == pytest.approx(5.187377517639621, abs=1e-12)
    prod = {r["bag"]: r for r in bags.exact_product(df).collect()}
    assert prod["right"]["digits"] == 200
    assert prod["right"]["product"].startswith("93926587232986960892")
    assert prod["right"]["product"].endswith("0" * 27) and not prod["right"]["product"].endswith("0" * 28)


def test_set_difference_keeps_left_repeats(spark):
    df = spark.createDataFrame([("left", 1), ("left", 1), ("left", 2), ("left", 2),
                                ("right", 2), ("left", None), ("right", None)],
                               "bag string, value bigint")
    rows = sorted(r["value"] for r in bags.set_difference(df)
                  .where("direction = 'left_minus_right'").collect())
    assert rows == [1, 1]
