"""Removing lines that repeat, exactly or nearly, across documents.

Candidates come from an argument that loses no pair. An edit changes at most
two of a line's pairs of neighbouring words, so two similar lines have most of
them in common. With all word pairs in one fixed order, the first few of both
lines then share at least one. Rare word pairs come first in that order, which
keeps the lines that share one few. The word pairs outweigh the texts, so lines
meet in several rounds, each for a part of all pairs; what a round shuffled is
removed before the next, and only lines that met a possible partner are stored.

Lines that share a word pair are first compared with one of them; this links
the copies of a line without listing all their pairs. Then those not linked
yet are compared with all others. Candidates are verified by their edit
similarity in words, and one line of every connected group stays: the first in
document order.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.storage import forget
from frostline.session import run_root, shared_dir, shuffles_released

_RANKS = 1 << 14  # words are ranked by frequency in so many classes
_ROUNDS = 8  # in which lines meet; each holds this part of the word pairs on disk
_MARKS = [f"mark{i}" for i in range(4)]  # parities of the word counts in 256 classes
_FEW_EDITS = 32  # tried first, as the time for long lines grows with the edits


def _word_ranks(texts: DataFrame) -> Column:
    """An array with the rank of every class of words, frequent ones highest."""
    counts = (texts.select(F.explode("words").alias("word"))
              .groupBy(F.pmod("word", F.lit(_RANKS)).alias("class")).count().collect())
    ranks = ["0"] * _RANKS
    for row in counts:
        ranks[row["class"]] = str(min(63, int(2 * math.log2(row["count"]))))
    return F.split(F.lit(",".join(ranks)), ",").cast("array<int>")


def _marked() -> list[Column]:
    """Size and parities of a line's ``words``, by which most unlike lines are told apart."""
    return [F.size("words").alias("size"), *[F.expr(
        f"aggregate(words, 0L, (bits, w) -> IF((shiftrightunsigned(w, 6) & 3) = {i}, bits ^ shiftleft(1L, w), bits))")
        .alias(mark) for i, mark in enumerate(_MARKS)]]


def _keys(texts: DataFrame, similarity: float) -> DataFrame:
    """(keys, line, size, marks): the word pairs by which each line meets others.

    Of lines a and b with at most d edits, the longer one of n words, at least
    n + 1 - 2d word pairs are common, counting those with the borders. The
    first 2 (1 - similarity) n + 1 of each then hold a common one. Below a
    similarity of a half single words take the place of pairs.
    """
    ranks = _word_ranks(texts)
    rank = lambda w: F.get(ranks, F.pmod(w, F.lit(_RANKS)))
    key = lambda v, w: (F.shiftleft((rank(v) + rank(w)).cast("long"), 56)
                        .bitwiseOR(F.shiftrightunsigned(F.xxhash64(v, w), 8)))
    border = F.array(F.lit(0))
    if similarity >= 0.5:
        edited, keys = 2, F.zip_with(F.concat(border, "words"), F.concat("words", border), key)
    else:
        edited, keys = 1, F.transform("words", lambda w: key(w, w))
    first = F.floor(F.size("words") * (edited * (1 - similarity)) + 1e-6).cast("int") + 1
    return texts.select(
        F.array_distinct(F.slice(F.sort_array(keys), F.lit(1), first)).alias("keys"), "line",
        *_marked())


def _allowed(longest: Column, similarity: float) -> Column:
    """The most edits between lines of which the longer has ``longest`` words."""
    return F.floor(longest * (1 - similarity) + 1e-9).cast("int")


def _possible(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and parities allow a link. An edit changes at most two parities."""
    edits = _allowed(F.greatest(f"{a}.size", f"{b}.size"), similarity)
    changed = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in _MARKS), F.lit(0))
    return (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= edits) & (changed <= 2 * edits)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path`` and read again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _met(keys: DataFrame, similarity: float) -> DataFrame:
    """The rows (key, own) of lines that share their key with a possible partner."""
    own = keys.select("key", F.struct("line", "size", *_MARKS).alias("own"))
    other = own.select(F.col("key").alias("other_key"), F.col("own").alias("other"))
    return own.join(other, (F.col("key") == F.col("other_key")) & (F.col("own.line") != F.col("other.line"))
                    & _possible("own", "other", similarity), "left_semi")


def _word_codes(words: str, bits: int) -> Column:
    """A string with one character per word, for edit distance in words.

    The character stands for 20 of the hash's 32 bits, from ``bits`` on.
    """
    code = lambda w: F.hex(F.shiftrightunsigned(w, bits).bitwiseAND(0xFFFFF) + 0x10000)
    return F.decode(F.unhex(F.array_join(F.transform(words, lambda w: F.lpad(code(w), 8, "0")), "")), "UTF-32")


def _asked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``texts`` of all lines in ``pairs``."""
    asked = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    return texts.join(asked, "line", "left_semi")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose word counts allow a link, so that few are joined with whole lines."""
    marked = _asked(texts, pairs).select("line", *_marked())
    a, b = (marked.select(F.col("line").alias(x), F.struct("size", *_MARKS).alias(f"of_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(_possible("of_a", "of_b", similarity)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of lines that are similar."""
    pairs = _alike(pairs.distinct().checkpoint(), texts, similarity).checkpoint()
    codes = _asked(texts, pairs).select("line", _word_codes("words", 0).alias("codes"),
                                        _word_codes("words", 12).alias("others"))
    allowed = _allowed(F.greatest(F.length("x"), F.length("y")), similarity)
    within = lambda edits, x="x", y="y": F.call_function("levenshtein", x, y, edits) >= 0
    side = lambda line, x: codes.select(F.col("line").alias(line), F.col("codes").alias(x), F.col("others").alias(f"{x}2"))
    # Different words may share one code, so links must hold in two codings.
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
            .where(within(F.least(allowed, F.lit(_FEW_EDITS))) | ((allowed > _FEW_EDITS) & within(allowed)))
            .where(within(allowed, "x2", "y2"))
            .select("a", "b").checkpoint())


def _similar_lines(texts: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Links (a, b) that connect all similar lines of ``texts`` (line, words)."""
    same_key = Window.partitionBy("key")
    keys = _stored(_keys(texts, similarity), f"{folder}/keys")
    exploded = keys.select(F.explode("keys").alias("key"), "line", "size", *_MARKS)
    met = reduce(DataFrame.union, [
        _stored(_met(exploded.where(F.pmod("key", F.lit(_ROUNDS)) == part), similarity), f"{folder}/met-{part}")
        for part in range(_ROUNDS)]).withColumn("lead", F.min("own").over(same_key))
    forget(folder, "keys")
    links = _verified(met.where(F.col("own.line") != F.col("lead.line"))
                      .where(_possible("own", "lead", similarity))
                      .select(F.col("own.line").alias("a"), F.col("lead.line").alias("b")), texts, similarity)

    # Of two lines in different groups at least one is outside the key's lowest.
    groups = connected_components(links)
    grouped = (met.join(groups, F.col("own.line") == F.col("node"), "left")
               .select("key", "own", F.coalesce("component", "own.line").alias("group"))
               .select("key", "own", "group", F.min("group").over(same_key).alias("low"),
                       F.max("group").over(same_key).alias("high")).where("low < high"))
    outside = grouped.where("group > low").select("key", F.col("own").alias("other"),
                                                  F.col("group").alias("other_group"))
    rest = (grouped.join(outside, "key").where("group < other_group OR group > other_group")
            .where(_possible("own", "other", similarity))
            .select(F.greatest("own.line", "other.line").alias("a"), F.least("own.line", "other.line").alias("b")))
    links = links.union(_verified(rest, texts, similarity))
    for part in range(_ROUNDS):
        forget(folder, f"met-{part}")
    return links


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines of ``docs`` (doc, text) that repeat an earlier one.

    ``doc`` identifies and orders the documents. Returns (doc, position), the
    position counting lines from 0. Blank lines never repeat.
    """
    lines = (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("position", "raw"))
             .withColumn("normal", F.lower(F.trim("raw"))).where("normal <> ''")
             .select("doc", "position", "normal", F.xxhash64("normal").alias("line")))
    words = F.transform(F.split("normal", " "), lambda w: F.hash(w))
    folder = run_root(docs.sparkSession, "line-dedup")
    with shuffles_released(docs.sparkSession):
        distinct = _stored(
            lines.select("doc", "position", "line", words.alias("words")).groupBy("line")
            .agg(F.min(F.struct("doc", "position")).alias("first"), F.count("*").alias("copies"),
                 F.first("words").alias("words")), f"{folder}/lines")
        links = _similar_lines(distinct.select("line", "words"), similarity, folder)
        groups = connected_components(links).withColumnRenamed("node", "line")
        first = _stored(distinct.drop("words"), f"{folder}/first")
    forget(folder, "lines")  # the words take most of the space
    grouped = first.join(groups, "line", "left").withColumn("group", F.coalesce("component", "line"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("copies").alias("n"))
    repeats = (grouped.join(kept.where("n > 1"), "group").select("line", "kept"))
    return (lines.select("doc", "position", "line").join(repeats, "line")
            .where(F.struct("doc", "position") != F.col("kept")).select("doc", "position"))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated lines.

    Lines are divided by line feeds and compared lower-cased and trimmed. Two
    lines repeat one another if they are equal or if their word sequences have
    an edit similarity of at least ``similarity``. Of every connected group
    the first occurrence in order of doc_id and position stays. Adds
    lines_removed; all rows stay, even if no line is left.

    NULL and empty texts are returned as they are. Documents of NULL id come
    first. Rows that agree in doc_id and text count as one document and keep
    the same lines. Columns named lines_removed are replaced.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("lines_removed")
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    repeats = repeated_lines(docs.select(doc.alias("doc"), "text"), similarity)
    removed = (repeats.groupBy("doc").agg(F.collect_set("position").alias("removed"))
               .select(F.col("doc.doc_id").alias("_id"), F.col("doc.text_hash").alias("_hash"), "removed"))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n")
    return (docs.join(removed, docs["doc_id"].eqNullSafe(F.col("_id"))
                      & (F.xxhash64("text") == F.col("_hash")), "left")
            .withColumn("_lines", lines)
            .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(text))
            .select(*docs.columns, F.when(F.col("removed").isNull(), 0)
                    .otherwise(F.size("removed")).alias("lines_removed")))
