"""Reading raw input tables and writing result tables.

Raw inputs are Parquet tables with one row per text line (or per file),
exactly as a job receives them before parsing; they live in one folder as
``<folder>/<name>.parquet``.

Every write of a result table makes a new version in a folder of its own and
then records it as the current one. Frames that were opened before keep reading
their version, and a write that fails leaves the table as it was. Old versions
stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` of ``data_dir``, in the splits it is stored in."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and return
    the written table, so that callers continue from its files."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/data-{version}")
    (spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("written_at"))
     .write.mode("append").parquet(f"{path}/versions"))
    return spark.read.parquet(f"{path}/data-{version}")


def open_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``; None if never written."""
    try:
        versions = spark.read.parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return spark.read.parquet(
        f"{path}/data-{versions.agg(F.max_by('version', 'written_at')).first()[0]}")
