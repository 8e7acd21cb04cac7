"""Removing documents whose text occurred before, as files keep arriving.

A streaming aggregation keeps one entry per text: its digest, the smallest id
that has it, the file where that row lies, and the number of copies. The entries
never expire. They live on disk, in the state store of the stream's checkpoint,
so a later run goes on where the last one ended and reads new files only.

Equal digests are a hit, not yet a proof: the texts behind them are compared in
full, and should different texts ever share a digest, they are told apart by
the texts themselves. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import shared_dir

_ROWS_PER_PARTITION = 1 << 20  # of the state, which keeps its partitions for good
_HOT_SHARE = 1000  # texts with more than this part of all rows are joined apart
_SETTINGS = {"spark.sql.streaming.stateStore.providerClass":
             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
             # Between runs the state need not stay open on the executors.
             "spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def normal_text(text: Column) -> Column:
    """Every stretch of ASCII white space as one blank; NULL as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def absorb_documents(spark: SparkSession, source: str, state: str,
                     digest: Callable[[Column], Column] = sha256_digest) -> None:
    """Take the Parquet files of ``source`` (doc_id, text) that are new since
    the last call into the entries kept under ``state``.

    ``source`` is a folder or a pattern. ``state`` must be reachable by all
    executors. Stopping and starting again loses or repeats no file.
    """
    table = spark.read.parquet(source)
    settings = _SETTINGS | {"spark.sql.shuffle.partitions": str(1 + table.count() // _ROWS_PER_PARTITION)}
    before = {name: spark.conf.get(name) for name in settings}
    arriving = (spark.readStream.schema(table.schema).parquet(source)
                .select(digest(normal_text(F.col("text"))).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("_metadata.file_path").alias("file"))
                .groupBy("digest").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.count("*").alias("copies")))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        (arriving.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def first_copies(spark: SparkSession, state: str) -> DataFrame:
    """The entries under ``state``: digest, keep_id, file and copies."""
    shared_dir(spark)
    return (spark.read.format("statestore").load(state)
            .select("key.digest", F.col("value.min.doc_id").alias("keep_id"), "value.min.file",
                    F.col("value.count").alias("copies")).checkpoint())


def mark_copies(docs: DataFrame, firsts: DataFrame,
                digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """Say of each of ``docs`` (doc_id, text) whether it stays.

    ``firsts`` holds the entries for these documents and others before them.
    Texts are equal if they agree after replacing each stretch of ASCII white
    space by a blank. Returns one row per input row: doc_id, keep_id (the
    smallest doc_id with this text), group_size, kept and text_sha256.

    NULL and empty texts are equal. NULL counts as the smallest doc_id. Rows
    that agree in doc_id and text are marked alike. Other columns are left out,
    and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normal_text(F.col("text")).alias("text"))
    keyed = texts.withColumn("digest", digest(F.col("text")))
    rows = keyed.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")).checkpoint()

    # Copies combine inside each task, so even the most frequent text moves only once per task.
    differing = (keyed.groupBy("digest", "text").agg(F.count("*").alias("copies"))
                 .groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest").checkpoint())
    if not differing.isEmpty():
        apart = keyed.join(differing, "digest", "left_semi")
        own = apart.groupBy("text").agg(F.min(F.struct("doc_id")).alias("first"), F.count("*").alias("copies"))
        exact = apart.join(own, "text").select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                                               F.col("first.doc_id").alias("keep_id"), "copies")
        rows, firsts = (table.join(differing, "digest", "left_anti") for table in (rows, firsts))

    # At most _HOT_SHARE texts can be that frequent, so they fit into every task.
    total = firsts.agg(F.sum("copies")).first()[0] or 0
    hot = firsts.where(F.col("copies") * _HOT_SHARE > total).select("digest", "keep_id", "copies")
    met = rows.join(F.broadcast(hot), "digest", "left")
    marked = met.where("copies IS NOT NULL").unionByName(
        met.where("copies IS NULL").drop("keep_id", "copies").join(firsts.select(*hot.columns), "digest")).drop("digest")
    if not differing.isEmpty():
        marked = marked.unionByName(exact)
    return marked.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
