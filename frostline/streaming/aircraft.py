"""Tables kept up to date while receiver logs arrive: distinct aircraft per
hour, and every aircraft's latest position.

Log lines arrive as Parquet files ``(file_name, line_no, line)`` in a landing
folder. Each micro-batch parses its lines with the batch parser and writes a
folder named after its number. A micro-batch that is replayed after a failure
takes the same files and replaces its own folder, so stops and restarts neither
lose nor repeat a message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.aviation import slotted
from frostline.sources.adsb import parse_adsb_messages, valid_messages

LINE_SCHEMA = "file_name string, line_no bigint, line string"
_PAIR_SCHEMA = "slot timestamp_ntz, aircraft string, day date, batch_id bigint"
_CLOSED_SCHEMA = "until timestamp_ntz, batch_id bigint"
_HOUR_SCHEMA = "slot timestamp_ntz, aircraft bigint, batch_id bigint"
_POSITION_SCHEMA = "aircraft string, latest struct<msg_time: timestamp_ntz, file_name: string, line_no: bigint, " \
                   "latitude: double, longitude: double>, batch_id bigint"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _run(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
         write_batch: Callable[[DataFrame, int], None], files_per_batch: int,
         available_now: bool) -> StreamingQuery:
    """Start (or resume) a query; with ``available_now`` it takes every file
    present and stops."""
    lines = (spark.readStream.schema(LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Distinct aircraft per hour

def _counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("slot").agg(F.count_distinct("aircraft").alias("aircraft"))


def _open_pairs(spark: SparkSession, output_dir: str, since: Column) -> DataFrame:
    """Aircraft of all hours from ``since`` on, or of all hours if it is NULL."""
    return _written(spark, f"{output_dir}/pairs", _PAIR_SCHEMA).where(
        since.isNull() | ((F.col("day") >= F.to_date(since)) & (F.col("slot") >= since)))


def _hour_writer(output_dir: str, lateness_hours: int) -> Callable[[DataFrame, int], None]:
    late = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        file_day = F.try_to_timestamp(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1), F.lit("yyyy-MM-dd"))
        oldest = file_day.cast("timestamp_ntz") - late
        pairs = slotted(valid_messages(parse_adsb_messages(batch))).where(oldest.isNull() | (F.col("slot") >= oldest))
        (pairs.select("slot", "aircraft", F.to_date("slot").alias("day")).distinct()
         .write.mode("overwrite").partitionBy("day").parquet(f"{output_dir}/pairs/batch_id={batch_id}"))

        # Files come in order of their date, so nothing more can reach the hours
        # that are too old for this batch's last date.
        until = batch.agg(F.max(oldest)).first()[0]
        before = (_written(spark, f"{output_dir}/closed", _CLOSED_SCHEMA)
                  .where(F.col("batch_id") < batch_id).agg(F.max("until")).first()[0])
        until = max(filter(None, (until, before)), default=None)
        instant = lambda t: F.lit(t).cast("timestamp_ntz")
        final = _open_pairs(spark, output_dir, instant(before)).where(F.col("slot") < instant(until))
        _counts(final).write.mode("overwrite").parquet(f"{output_dir}/hours/batch_id={batch_id}")
        (spark.range(1).select(instant(until).alias("until"))
         .write.mode("overwrite").parquet(f"{output_dir}/closed/batch_id={batch_id}"))
    return write_batch


def run_distinct_aircraft_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                                 output_dir: str, lateness_hours: int = 3, files_per_batch: int = 100,
                                 available_now: bool = True) -> StreamingQuery:
    """Count the distinct aircraft of every hour, emitting each hour once.

    Files must arrive in order of the date in their names. A message counts in
    its own hour unless that starts more than ``lateness_hours`` before the date
    of its file. An hour is final when a file arrives for which it is too old;
    the messages' own times never close an hour, so a wrong one does no harm.
    """
    return _run(spark, landing_dir, checkpoint_dir, _hour_writer(output_dir, lateness_hours),
                files_per_batch, available_now)


def read_hourly_counts(spark: SparkSession, output_dir: str, ended: bool = False) -> DataFrame:
    """The hours emitted so far, in time order; with ``ended`` also those still open."""
    hours = _written(spark, f"{output_dir}/hours", _HOUR_SCHEMA).select("slot", "aircraft")
    if ended:
        until = _written(spark, f"{output_dir}/closed", _CLOSED_SCHEMA).agg(F.max("until")).first()[0]
        hours = hours.unionByName(_counts(_open_pairs(spark, output_dir, F.lit(until).cast("timestamp_ntz"))))
    return hours.orderBy("slot")


# ---------------------------------------------------------------------------
# Latest positions

def _latest(reports: DataFrame) -> DataFrame:
    return reports.groupBy("aircraft").agg(F.max("latest").alias("latest"))


def _newest_version(positions: DataFrame) -> int | None:
    return positions.agg(F.max("batch_id")).first()[0]


def _position_writer(output_dir: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report = F.struct("msg_time", "file_name", "line_no", "latitude", "longitude")
        arrived = parse_adsb_messages(batch).where(
            "msg_type = '3' AND aircraft IS NOT NULL AND msg_time IS NOT NULL AND latitude IS NOT NULL "
            "AND longitude IS NOT NULL").select("aircraft", report.alias("latest"))
        kept = _written(batch.sparkSession, output_dir, _POSITION_SCHEMA).where(F.col("batch_id") < batch_id)
        kept = kept.where(F.col("batch_id") == F.lit(_newest_version(kept)))
        (_latest(_latest(arrived).unionByName(kept.drop("batch_id")))
         .write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}"))
    return write_batch


def run_latest_positions_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                                files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Keep each aircraft's latest position report, by its own time.

    Every micro-batch merges its reports into the table's last version and
    writes the next one, with one row per aircraft. The latest report is the
    largest by time, file and line, so the order of arrival doesn't matter.
    """
    return _run(spark, landing_dir, checkpoint_dir, _position_writer(output_dir), files_per_batch, available_now)


def read_latest_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest version of the position table."""
    positions = _written(spark, output_dir, _POSITION_SCHEMA)
    return (positions.where(F.col("batch_id") == F.lit(_newest_version(positions)))
            .select("aircraft", "latest.msg_time", "latest.latitude", "latest.longitude"))
