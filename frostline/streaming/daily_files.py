"""Continuous load of daily station files into the observation table.

Files of raw lines ``(file_name, line)`` land in a folder. Each micro-batch
parses its lines with the batch parser and writes the observations and the
malformed lines into folders named after the micro-batch id. The stream's
checkpoint records which files each micro-batch took; a micro-batch that is
replayed after a failure takes the same files and overwrites its own
folders, so no file is lost or loaded twice, however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.sources.ghcnd import OBS_COLUMNS, malformed_daily_lines, parse_daily_obs

LINE_SCHEMA = "file_name string, line string"


def _writer(table_dir: str, quarantine_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (parse_daily_obs(batch).write.mode("overwrite")
             .parquet(f"{table_dir}/batch_id={batch_id}"))
            (malformed_daily_lines(batch).write.mode("overwrite")
             .parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write_batch


def run_daily_files_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                           table_dir: str, quarantine_dir: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the load; with ``available_now`` it takes every file
    present and stops."""
    raw = (spark.readStream.schema(LINE_SCHEMA)
           .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = (raw.writeStream.foreachBatch(_writer(table_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The observations written so far."""
    return spark.read.parquet(table_dir).select(*OBS_COLUMNS)
