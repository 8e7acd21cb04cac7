"""Making the package known to executors that don't have it installed."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import frostline

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to all executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    home = os.path.dirname(os.path.abspath(frostline.__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="frostline-"), "frostline"),
                                  "zip", os.path.dirname(home), os.path.basename(home))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
