"""Opening the tables that the two archive loads have stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.climate import load_climate_archive
from frostline.plans.hourly import load_hourly_archive
from frostline.session import output_root
from frostline.sources.tables import open_table

#: Stored tables and the load that writes them.
STORED_TABLES = {
    "countries": load_climate_archive, "stations": load_climate_archive,
    "inventory": load_climate_archive, "daily_obs": load_climate_archive,
    "hourly_stations": load_hourly_archive, "hourly_obs": load_hourly_archive,
}


def open_archives(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables of both archives by name, without reading raw text.

    The frames have the columns that ``frostline.operators`` work on. Each is
    also registered as a temporary view of its name. A load that hasn't run
    yet runs first.
    """
    tables = {}
    for name, load in STORED_TABLES.items():
        path = f"{output_root(spark, data_dir)}/{name}"
        table = open_table(spark, path)
        if table is None:
            load(spark, data_dir)
            table = open_table(spark, path)
        table.createOrReplaceTempView(name)
        tables[name] = table
    return tables


def open_loaded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open both archives and report each table's rows and columns."""
    return reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.array(*map(F.lit, table.columns)).alias("column_names"))
        for name, table in open_archives(spark, data_dir).items()])
