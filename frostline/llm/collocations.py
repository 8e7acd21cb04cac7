"""Finding fixed phrases: words that stand together more often than by chance.

Texts are cut at punctuation, and word groups are counted per language. A word
is a 64-bit number, tested to be unique, and a phrase the row of its words'
numbers. Every task counts its phrases in quotient filters, which are merged in
rounds: each round joins the filters of many tasks and divides them further by
key, so a filter stays small however many there are.

A phrase can only be frequent if both phrases that lack its first or last word
are. So one length is counted after the other, and of each only phrases made of
frequent shorter ones. Tasks know those from bit maps of a fixed size, which may
let others through but lose none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.arrow_text import mix64, split_words, text_slices
from frostline.llm.quotient_filter import add_up, pack, scrambled, unpack, unscrambled
from frostline.session import run_root, shared_dir

_MAP_BITS = 26  # the bit maps take 8 MB each
_SPLIT_BITS = 8  # each round divides filters into 256 parts
_TOGETHER = 512  # and joins those of so many tasks
_FLUSH = 1 << 20  # phrases a task holds before it passes them on
_SLICE_BYTES = 3 << 20  # text treated at once
_CODES = np.arange(256, dtype=np.uint8)
_CODES[65:91] += 32  # A-Z become a-z
_CODES[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 10  # all that ends a piece becomes a line feed

_FILTER = ("bucket long, shard long, size long, places binary, remainders binary, rest binary, "
           "counts binary, large binary")
_FILTER_TYPE = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("size", pa.int64()),
                          *[(c, pa.binary()) for c in ("places", "remainders", "rest", "counts", "large")]])


def _pieces(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, lower-cased in A-Z, and the text of each piece."""
    texts = pa.concat_arrays([pc.fill_null(part.column("text").cast(pa.large_string()), ""),
                              pa.array([], type=pa.large_string())])
    _, offsets, data = texts.buffers()
    mapped = _CODES[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    lists = pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped)), "\n")
    return lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())


def _numbered(part: pa.RecordBatch, seed: str) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Number and piece of every word, the words, and the text of every word."""
    pieces, text = _pieces(part)
    words, bounds = split_words(pieces, lower=False)
    piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))
    number = lambda strings: pd.util.hash_array(strings.to_numpy(zero_copy_only=False), hash_key=seed,
                                                categorize=False)
    coded, lang = words.dictionary_encode(), part.column("lang").dictionary_encode()
    text = text[piece]
    salt = mix64(number(lang.dictionary) | np.uint64(1))[lang.indices.to_numpy()][text]
    own = number(coded.dictionary)[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    return mix64(own + salt), piece, words, text


def _place(number: np.ndarray) -> np.ndarray:
    return (number >> np.uint64(64 - _MAP_BITS)).astype(np.int64)


def _bit_map(numbers: DataFrame) -> bytes:
    """A bit for each of the 2 ** _MAP_BITS places that ``numbers`` (number) take."""
    place = F.shiftrightunsigned("number", 64 - _MAP_BITS) + 1  # Spark's maps count from 1
    bucket = F.expr("bitmap_bucket_number(place)")
    parts = (numbers.select(place.alias("place")).groupBy(bucket.alias("bucket"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect())
    size = 1 << 12  # Spark's maps hold so many bytes each
    whole = bytearray(1 << (_MAP_BITS - 3))
    for row in parts:
        at = (row["bucket"] - 1) * size
        whole[at:at + size] = row["bits"].ljust(size, b"\0")
    return bytes(whole)


def _marked(bit_map: bytes, number: np.ndarray) -> np.ndarray:
    place = _place(number)
    return (np.frombuffer(bit_map, np.uint8)[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _phrase_numbers(words: list[np.ndarray]) -> np.ndarray:
    """One number per phrase from those of its first words, second words and so on."""
    return reduce(lambda number, word: mix64(number * np.uint64(3) + word), words)


def _filters(keys: np.ndarray, counts: np.ndarray, shard: int, shared: int) -> pa.RecordBatch:
    """Sorted keys as filters of one bucket each, by the upper ``shared`` bits."""
    bucket = (keys[:, 0] >> np.uint64(64 - shared)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0, [True]])) if len(keys) else [0]
    return pa.RecordBatch.from_pylist(
        [{"bucket": int(bucket[a]), "shard": shard} | pack(keys[a:z], counts[a:z], shared)
         for a, z in zip(cuts[:-1], cuts[1:])], schema=_FILTER_TYPE)


def _merger(shared: int, after: int):
    """Joins the filters of one bucket and divides the result by more bits."""
    def merge(key, table):
        parts = [unpack(row, shared, row["bucket"]) for row in table.to_pylist()]
        keys, counts = add_up(*map(np.concatenate, zip(*parts)))
        return pa.Table.from_batches([_filters(keys, counts, key[1].as_py(), after)])
    return merge


def _merged(filters: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """One filter per bucket from those of all shards, and the number of bits
    that name a bucket."""
    spark, shared, step = filters.sparkSession, _SPLIT_BITS, 0
    filters.write.parquet(f"{folder}/0")
    while True:
        filters = spark.read.schema(_FILTER).parquet(f"{folder}/{step}")
        shards = filters.select("shard").distinct().count()
        if shards <= 1:
            return filters, shared
        groups = -(-shards // _TOGETHER)
        after = min(shared + _SPLIT_BITS, 48) if groups > 1 else shared
        step += 1
        (filters.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(groups)) if groups > 1 else F.lit(0).cast("long"))
         .groupBy("bucket", "shard").applyInArrow(_merger(shared, after), _FILTER).write.parquet(f"{folder}/{step}"))
        shared = after


def _count_phrases(docs: DataFrame, length: int, seed: str, shorter: bytes, least: int, folder: str) -> DataFrame:
    """(phrase, count) of the phrases of ``length`` words that occur at least
    ``least`` times. ``shorter`` marks the frequent phrases of one word less."""
    spark = docs.sparkSession
    marks = spark.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, flushes = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                yield _filters(*add_up(*map(np.concatenate, zip(*held))),
                               (TaskContext.get().partitionId() << 24) + flushes, _SPLIT_BITS)
                held.clear()

        for batch in batches:
            for part in text_slices(batch, limit=_SLICE_BYTES):
                number, piece, _, _ = _numbered(part, seed)
                starts = len(number) - length + 1
                if starts < 1:
                    continue
                fits = _marked(marks.value, _phrase_numbers([number[i:starts + 1 + i] for i in range(length - 1)]))
                at = np.flatnonzero(fits[:-1] & fits[1:] & (piece[length - 1:] == piece[:starts]))
                if len(at):
                    rows = np.column_stack([number[at + i] for i in range(length)])
                    held.append(add_up(scrambled(rows), np.ones(len(at), dtype=np.int64)))
                    size += len(held[-1][0])
                if size >= _FLUSH:
                    yield from flush()
                    size, flushes = 0, flushes + 1
        yield from flush()

    filters, shared = _merged(docs.mapInArrow(count, _FILTER), folder)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = unpack(row, shared, row["bucket"])
                keys, counts = keys[counts >= least], counts[counts >= least]
                rows = unscrambled(keys)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())),
                     pa.array(counts)], names=["phrase", "count"])

    return filters.mapInArrow(frequent, "phrase array<long>, count long")


def _count_words(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, str]:
    """All words (number, lang, word, count), the number of word occurrences
    per lang, and the seed under which no frequent word shares its number."""
    attempt = 0
    while True:
        seed = f"phrase-word-{attempt:04d}"

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, limit=_SLICE_BYTES):
                    number, _, words, text = _numbered(part, seed)
                    _, first, counts = np.unique(number, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number[first].view(np.int64)), part.column("lang").take(pa.array(text[first])),
                         words.take(pa.array(first)), pa.array(counts)], names=["number", "lang", "word", "count"])

        words = (docs.mapInArrow(count, "number long, lang string, word string, count long").repartition("number")
                 .groupBy("number", "lang", "word").agg(F.sum("count").alias("count")).checkpoint())
        shared = words.groupBy("number").agg(F.count("*").alias("words"), F.sum("count").alias("count"))
        if shared.where(f"words > 1 AND count >= {least}").isEmpty():
            return words.where(F.col("count") >= least), words.groupBy("lang").agg(F.sum("count").alias("n")), seed
        attempt += 1


def find_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (text, lang).

    Texts are lower-cased in A-Z, cut at . , ; : ! ? and line ends, and divided
    into words by blanks and tabs. Phrases have 2 to ``longest`` words and occur
    at least ``least`` times. Dividing a phrase in two parts, which occur l and r
    times, gives floor(1000 * a * n / (l * r)), with a for the phrase's own and n
    for all word occurrences of its language; its lowest such value counts, on
    ties that of the earliest cut. Phrases that only occur inside one longer
    phrase are left out. Returns lang, rank, phrase, a, l, r, n and score by
    falling score, then a, then phrase.

    NULL texts are empty, and the language of NULL is ``und``. Repeated rows
    count each time. Without frequent phrases there are no rows.
    """
    shared_dir(docs.sparkSession)
    folder = run_root(docs.sparkSession, "phrases")
    docs = docs.select(F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words, totals, seed = _count_words(docs, least)
    numbers, found = words.select("number"), []
    for length in range(2, longest + 1):
        found.append(_count_phrases(docs, length, seed, _bit_map(numbers), least, f"{folder}/{length}").checkpoint())
        numbers = found[-1].mapInArrow(_numbers, "number long")
    phrases = reduce(DataFrame.union, found)
    best = _scored(phrases, words, totals)
    order = [F.desc("score"), F.desc("a")]
    # Only the spelling of phrases that may be among the first is needed.
    ahead = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("place") <= top).drop("place")
    spelled = (ahead.select("phrase", F.posexplode("phrase").alias("position", "number"))
               .join(words.select("number", "word"), "number").groupBy("phrase")
               .agg(F.array_sort(F.collect_list(F.struct("position", "word"))).alias("words"))
               .select("phrase", F.array_join("words.word", " ").alias("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return (ahead.join(spelled, "phrase").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = batch.column("phrase").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_numbers(list(rows.T)).view(np.int64))], names=["number"])


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """(phrase, lang, a, l, r, n, score) of the phrases not bound to a longer one."""
    size = F.size("phrase")
    # A longer phrase as frequent as one inside it implies one that is a single word longer.
    inner = phrases.where(size > 2).select(F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"), "count")
    free = phrases.join(inner.distinct(), ["phrase", "count"], "left_anti").select("phrase", F.col("count").alias("a"))
    counts = phrases.union(words.select(F.array("number"), "count"))
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("phrase", F.lit(1), F.col("cut")).alias("head"),
        F.slice("phrase", F.col("cut") + 1, size - F.col("cut")).alias("tail"))
    part = lambda name, count: counts.select(F.col("phrase").alias(name), F.col("count").alias(count))
    langs = words.join(totals, "lang").select("number", "lang", "n")
    exact = lambda *columns: " * ".join(f"CAST({c} AS DECIMAL(18, 0))" for c in columns)
    score = F.expr(f"(CAST({exact('a', 'n')} AS DECIMAL(34, 0)) * 1000BD) div ({exact('l', 'r')})")
    return (cuts.join(part("head", "l"), "head").join(part("tail", "r"), "tail")
            .join(langs, F.get("phrase", F.lit(0)) == F.col("number"))
            .withColumn("score", score)
            .groupBy("phrase", "lang", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("phrase", "lang", "a", "best.l", "best.r", "n", "best.score"))
