"""Yearly mean temperatures that follow changes of the daily station files.

The store keeps what every file contributes to the means, as sums and counts of
whole tenths, together with the file's fingerprint. An update parses only files
whose fingerprint is new, and drops the contributions of changed and vanished
ones. All this lies in one table, so an update that fails changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.daily import TMAX, TMIN, with_station_names
from frostline.sources.ghcnd import parse_daily_obs
from frostline.sources.tables import open_table, write_table

_SUMS = ["tmax_sum", "tmax_count", "tmin_sum", "tmin_count"]


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """A fingerprint of each file's lines that ignores their order but not repeats."""
    total = lambda seed: F.sum(F.xxhash64("line", F.lit(seed)).cast("decimal(38,0)"))
    return lines.groupBy("file_name").agg(
        F.concat_ws("/", F.count("*"), total("a"), total("b")).alias("fingerprint"))


def _contributions(lines: DataFrame, names: DataFrame) -> DataFrame:
    value = lambda element: F.when(F.col("element") == element, F.col("value"))
    named = with_station_names(parse_daily_obs(lines, elements=[TMAX, TMIN], with_file=True), names)
    return (named.groupBy("file_name", "station_name", F.year("date").alias("year"))
            .agg(F.sum(value(TMAX)).alias("tmax_sum"), F.count(value(TMAX)).alias("tmax_count"),
                 F.sum(value(TMIN)).alias("tmin_sum"), F.count(value(TMIN)).alias("tmin_count")))


def refresh_yearly_means(lines: DataFrame, names: DataFrame, path: str) -> DataFrame:
    """Bring the store at ``path`` up to date with the daily files ``lines``
    (file_name, line) and return the yearly means.

    ``names`` (station_id, station_name) must be the same at every update. One
    row per station_name and year: mean_tmax and mean_tmin in °C, NULL if the
    files hold no such values any more.
    """
    current = file_fingerprints(lines)
    stored = open_table(lines.sparkSession, path)
    if stored is None:
        changed, kept = current, None
    else:
        same = stored.select("file_name", "fingerprint").distinct()
        changed = current.join(same, ["file_name", "fingerprint"], "left_anti")
        kept = stored.join(current, ["file_name", "fingerprint"], "left_semi")
    parsed = _contributions(lines.join(changed.select("file_name"), "file_name", "left_semi"), names)
    # A file without values keeps a row, so that it isn't parsed again.
    store = changed.join(parsed, "file_name", "left").select("file_name", "fingerprint", "station_name", "year", *_SUMS)
    return yearly_means(write_table(store if kept is None else store.unionByName(kept), path))


def yearly_means(store: DataFrame) -> DataFrame:
    """The means that the stored contributions add up to."""
    mean = lambda name: F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")) / 10
    return (store.where("station_name IS NOT NULL").groupBy("station_name", "year")
            .agg(mean("tmax").alias("mean_tmax"), mean("tmin").alias("mean_tmin")))
