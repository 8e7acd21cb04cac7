"""Sequential computations over ordered rows that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task. When one aircraft, file or station holds a large share of all rows,
that task becomes the whole job. The helpers here split each key's rows into
chunks (an hour, a file, a block of line numbers), run the window inside each
chunk, and carry what crosses a chunk border through a small per-chunk table
(one row per chunk), whose own window is short.

``with_position`` numbers rows globally in a total order without funnelling
them through one task: a range shuffle sorts, each partition counts its rows,
and a prefix sum over the partition counts (one row per partition) gives
every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def previous_row(df: DataFrame, keys: Sequence[str], chunk: str,
                 order: Sequence[str], values: Sequence[str],
                 out: str = "previous") -> DataFrame:
    """Add ``out``: a struct of ``values`` from the preceding row of the key.

    Rows are ordered by ``order`` within ``keys``; ``chunk`` must be a column
    that never decreases along that order. The first row of a key gets NULL.
    """
    keys, order, values = list(keys), list(order), list(values)
    inner = Window.partitionBy(*keys, chunk).orderBy(*order)
    rec = F.struct(*[F.col(v) for v in values])
    staged = (df.withColumn("_rec", rec)
              .withColumn("_first", F.row_number().over(inner) == 1)
              .withColumn("_prev_in", F.lag("_rec").over(inner)))
    last = (staged.groupBy(*keys, chunk)
            .agg(F.max_by("_rec", F.struct(*order)).alias("_last")))
    carried = (last.withColumn("_carry", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(chunk))).drop("_last"))
    return (staged.join(carried, [*keys, chunk])
            .withColumn(out, F.when(F.col("_first"), F.col("_carry"))
                        .otherwise(F.col("_prev_in")))
            .drop("_rec", "_first", "_prev_in", "_carry"))


def running_max_before(df: DataFrame, keys: Sequence[str], chunk: str,
                       order: Sequence[str], value: str,
                       out: str = "max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` of all earlier rows of the key."""
    keys, order = list(keys), list(order)
    inner = (Window.partitionBy(*keys, chunk).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    staged = df.withColumn("_in", F.max(value).over(inner))
    per_chunk = staged.groupBy(*keys, chunk).agg(F.max(value).alias("_chunk_max"))
    carried = per_chunk.withColumn("_carry", F.max("_chunk_max").over(
        Window.partitionBy(*keys).orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1))).drop("_chunk_max")
    return (staged.join(carried, [*keys, chunk])
            .withColumn(out, F.greatest("_in", "_carry"))
            .drop("_in", "_carry"))


def running_sum(df: DataFrame, keys: Sequence[str], chunk: str,
                order: Sequence[str], value: str, out: str = "running") -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows of the key."""
    keys, order = list(keys), list(order)
    inner = (Window.partitionBy(*keys, chunk).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    staged = df.withColumn("_in", F.sum(value).over(inner))
    per_chunk = staged.groupBy(*keys, chunk).agg(F.sum(value).alias("_chunk_sum"))
    carried = per_chunk.withColumn("_carry", F.coalesce(F.sum("_chunk_sum").over(
        Window.partitionBy(*keys).orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_chunk_sum")
    return (staged.join(carried, [*keys, chunk])
            .withColumn(out, F.col("_in") + F.col("_carry"))
            .drop("_in", "_carry"))


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in the total order given by ``order``.

    ``order`` should break all ties among distinct rows; equal rows may take
    their positions in any order. The sorted rows are checkpointed so that
    the numbering and the partition counts come from the same data.
    """
    shared_dir(df.sparkSession)
    order = list(order)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_mid", _ROW_BITS)
    index = F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)
    offsets = (tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_n"))
    # One row per partition: its size is bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(out, F.col("_offset") + index + 1)
            .drop("_mid", "_part", "_offset"))
