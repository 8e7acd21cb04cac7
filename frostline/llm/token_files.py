"""Token ids as flat binary files with 64-bit document offsets.

``write_token_files`` stores a corpus as shards. A shard consists of

* ``<shard>.tokens``: all token ids, unsigned little-endian integers of 16 bits
  if the vocabulary fits, else of 32 bits, without any header;
* ``<shard>.offsets``: unsigned 64-bit integers, one more than documents;
  document i holds the ids from offset i up to offset i + 1;
* ``<shard>.documents``: signed 64-bit document ids.

Shards follow one another in document order. The index table lists them with
the number of ids before each (its base), a prefix sum over the shards, so that
a document's place in the whole corpus is its shard's base plus its offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.arrow_text import binary_column, text_slices
from frostline.llm.storage import flat_array, locate
from frostline.llm.tokenizing import encoder

_NO_ID = np.iinfo(np.int64).min  # stands for a NULL document id
_READ_TOKENS = 4 << 20


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into ``folder``.

    Returns the index table, also stored under ``folder``: shard, path, width
    (bytes per id), documents, tokens and base. ``folder`` must be new and
    reachable by all executors. Every document ends with ``end_id``; NULL and
    empty texts hold nothing else. NULL ids come first, repeated ids stay
    separate documents, an empty table gives an empty index.

    A task that runs again writes files of its own, and only those named by
    its successful attempt enter the index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        width = 2 if coder.size <= 1 << 16 else 4
        files, root = locate(folder)
        files.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        documents = tokens = 0
        with (files.open_output_stream(f"{root}/{name}.tokens") as ids_out,
              files.open_output_stream(f"{root}/{name}.offsets") as offsets_out,
              files.open_output_stream(f"{root}/{name}.documents") as documents_out):
            offsets_out.write(np.zeros(1, dtype="<u8").tobytes())
            for batch in batches:
                for part in text_slices(batch):
                    ids, bounds = coder.encode(part.column("text"), end_id)
                    ids_out.write(ids.astype(f"<u{width}").tobytes())
                    offsets_out.write((bounds[1:] + tokens).astype("<u8").tobytes())
                    known = part.column("doc_id").fill_null(_NO_ID)
                    documents_out.write(known.to_numpy(zero_copy_only=False)
                                        .astype("<i8").tobytes())
                    documents += part.num_rows
                    tokens += len(ids)
        if documents:
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "path": f"{folder}/{name}", "width": width,
                "documents": documents, "tokens": tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = ordered.mapInArrow(
        write, "shard long, path string, width long, documents long, tokens long")
    spark = docs.sparkSession
    shards.write.parquet(f"{folder}/shards")
    # One row per shard, so a single ordered window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/shards")
     .withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Documents of an index table: doc_id, start (ids of all documents before
    it), n_tokens and ids (unsigned 32-bit little-endian).

    The files are memory-mapped and read a bounded number of ids at a time.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.large_binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = flat_array(f"{shard['path']}.tokens", f"<u{shard['width']}")
                offsets = flat_array(f"{shard['path']}.offsets", "<u8").astype(np.int64)
                documents = flat_array(f"{shard['path']}.documents", "<i8")
                a = 0
                while a < len(documents):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + _READ_TOKENS,
                                                       side="right")) - 1)
                    ids = tokens[offsets[a]:offsets[b]].astype("<u4")
                    owner = np.asarray(documents[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owner, mask=owner == _NO_ID),
                         pa.array(shard["base"] + offsets[a:b]),
                         pa.array(np.diff(offsets[a:b + 1])),
                         binary_column(ids, offsets[a:b + 1] - offsets[a])], schema=schema)
                    a = b

    shards = index.count()
    return (index.select("path", "width", "base").repartition(max(1, shards))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
