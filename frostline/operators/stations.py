"""Station-list queries of the daily network: listings, lookups, country
counts and consistency checks between the station list, the country list,
the inventory and the observation files.

Inputs are the typed tables of ``frostline.sources.ghcnd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.ordering import with_position
from frostline.functions.parsing import base_name, trim_blanks


def stations_sorted_by_name(stations: DataFrame) -> DataFrame:
    """All stations numbered by name (binary order, NULL last), then id,
    latitude, longitude and elevation."""
    order = [F.col("name").asc_nulls_last(), F.col("station_id").asc_nulls_last(),
             F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last(),
             F.col("elevation").asc_nulls_last()]
    cols = ["station_id", "name", "country_code", "latitude", "longitude", "elevation"]
    return with_position(stations.select(*cols), order).select("position", *cols)


def stations_in_country(stations: DataFrame, country: str = "GM") -> DataFrame:
    """Stations of one country numbered by name (NULL last), then id."""
    order = [F.col("name").asc_nulls_last(), F.col("station_id").asc_nulls_last(),
             F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last(),
             F.col("elevation").asc_nulls_last()]
    cols = ["station_id", "name", "latitude", "longitude", "elevation"]
    subset = stations.where(F.col("country_code") == F.lit(country)).select(*cols)
    return with_position(subset, order).select("position", *cols)


def stations_per_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct stations per country, ranked by count, then code and name.

    The ranking window runs over one row per country, which is bounded by
    the number of country codes.
    """
    counts = (stations.select("station_id", "country_code").distinct()
              .join(countries, "country_code")
              .groupBy("country_code", "country_name")
              .agg(F.count("station_id").alias("stations")))
    rank = F.row_number().over(Window.orderBy(
        F.desc("stations"), "country_code", "country_name"))
    return counts.select(rank.cast("bigint").alias("rank"), "country_code",
                         "country_name", "stations")


def station_by_name(stations: DataFrame, name: str) -> DataFrame:
    """Stations whose name equals ``name`` ignoring case and surrounding blanks.

    The name is compared as a literal value, never pasted into SQL.
    """
    wanted = F.upper(trim_blanks(F.lit(name)))
    return (stations.where(F.upper(trim_blanks("name")) == wanted)
            .select("station_id", "name", "latitude", "longitude", "elevation"))


def station_country_orphans(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations whose country code is missing from the country list."""
    codes = countries.select("country_code").distinct()
    return (stations.select("station_id", "country_code").distinct()
            .join(codes, "country_code", "left_anti")
            .select("station_id", "country_code"))


def stations_missing_files(stations: DataFrame, daily_raw: DataFrame,
                           file_name: str = "file_name") -> DataFrame:
    """Stations without a daily file named ``<station_id>.dly``."""
    present = (daily_raw.select(base_name(file_name).alias("_base")).distinct()
               .where(F.col("_base").endswith(".dly"))
               .select(F.expr("substring(_base, 1, length(_base) - 4)").alias("station_id")))
    return (stations.groupBy("station_id").agg(F.min("name").alias("name"))
            .join(present, "station_id", "left_anti"))


def duplicate_station_names(stations: DataFrame) -> DataFrame:
    """Normalised names held by two or more stations, with the sorted ids."""
    named = (stations.where(F.col("name").isNotNull())
             .select(F.upper(trim_blanks("name")).alias("station_name"), "station_id")
             .distinct())
    return (named.groupBy("station_name")
            .agg(F.count("station_id").alias("stations"),
                 F.array_sort(F.collect_list("station_id")).alias("station_ids"))
            .where(F.col("stations") >= 2))


def country_element_grid(countries: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct stations for every (country, element) pair, zero where none.

    The grid is built by pivoting the counts per country on the element
    values and unpivoting again, so every listed country gets a row for every
    element without a cross join; codes missing from the country list drop
    out in the join.
    """
    codes = countries.select("country_code").distinct()
    elements = [r[0] for r in inventory.select("element").distinct()
                .where(F.col("element").isNotNull()).orderBy("element").collect()]
    if not elements:
        return codes.select("country_code", F.lit(None).cast("string").alias("element"),
                            F.lit(0).cast("bigint").alias("stations")).limit(0)
    counts = (inventory.select("country_code", "element", "station_id").distinct()
              .groupBy("country_code").pivot("element", elements)
              .agg(F.count("station_id")))
    wide = codes.join(counts, "country_code", "left")
    aliases = [f"_e{i}" for i in range(len(elements))]
    renamed = wide.select("country_code", *[F.col(f"`{e}`").alias(a)
                                            for e, a in zip(elements, aliases)])
    stacked = renamed.unpivot("country_code", aliases, "_alias", "stations")
    mapping = F.create_map(*[x for e, a in zip(elements, aliases) for x in (F.lit(a), F.lit(e))])
    return stacked.select("country_code", mapping[F.col("_alias")].alias("element"),
                          F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"))


def inventory_coverage_check(inventory: DataFrame, daily_obs: DataFrame) -> DataFrame:
    """Inventory year ranges next to the years present in the observations."""
    observed = (daily_obs.groupBy("station_id", "element")
                .agg(F.min("year").alias("observed_first"),
                     F.max("year").alias("observed_last")))
    listed = inventory.select("station_id", "element", "first_year", "last_year").distinct()
    matches = (F.col("observed_first").isNotNull() & F.col("observed_last").isNotNull()
               & (F.col("observed_first") == F.col("first_year"))
               & (F.col("observed_last") == F.col("last_year")))
    return (listed.join(observed, ["station_id", "element"], "left")
            .select("station_id", "element", "first_year", "last_year", "observed_first",
                    "observed_last", F.coalesce(matches, F.lit(False)).alias("matches")))
