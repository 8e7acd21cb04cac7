"""frostline: Spark jobs for climate, flight-message and text data.

The package turns raw line-oriented inputs (fixed-width station lists, daily
and hourly observation files, receiver logs, track files, text corpora and
word lists) into typed tables and answers analytical questions over them
with DataFrame plans that Spark can distribute.

Layout:

* ``functions``  column expressions shared by parsers and operators
* ``sources``    parsers from raw lines to typed DataFrames, and table sinks
* ``operators``  DataFrame -> DataFrame analytics, grouped by domain
* ``plans``      ready-made jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of two jobs
"""

__version__ = "0.1.0"
