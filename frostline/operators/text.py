"""Character and word statistics, and dictionary-based language detection.

Counting explodes lines into characters or words and counts them with
Spark's hash aggregation, which combines counts inside each task before the
shuffle, so the shuffle carries one row per distinct key and task instead of
one per occurrence. Language detection joins each document's distinct words
to the word list and keeps, per document, the language with most hits.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.ordering import previous_row, running_sum
from frostline.functions.text import code_points, vocabulary_pieces, word_tokens

# Lines per block when a document's lines are processed in order.
LINE_BLOCK = 1 << 20

# Python's own whitespace split and lower-casing, for the one-pass summary.
_PUNCT_TABLE = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})

# The pandas functions below run in Python workers; shipping this module by
# value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def total_chars(lines: DataFrame) -> DataFrame:
    """Total code points of all line values (terminators excluded)."""
    return lines.agg(F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("chars"))


def char_frequency(lines: DataFrame) -> DataFrame:
    return (lines.select(F.explode(code_points("value")).alias("ch"))
            .groupBy("ch").agg(F.count("*").alias("count")))


def distinct_chars(freq: DataFrame) -> DataFrame:
    return freq.agg(F.count("*").alias("distinct_chars"))


def words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence of each line value."""
    return lines.select(*(keep or []), F.explode(word_tokens("value")).alias("word"))


def word_frequency(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count("*").alias("count"))


def top_n(freq: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent keys, ties in code point order, ranked 1..n.

    Spark strings compare by UTF-8 bytes, which orders like code points.
    """
    order = [F.desc("count"), F.col(key)]
    rank = F.row_number().over(Window.orderBy(*order))
    return (freq.orderBy(*order).limit(n)
            .select(rank.cast("bigint").alias("rank"), key, "count"))


def document_vocabulary(corpus: DataFrame) -> DataFrame:
    """Distinct lower-cased words of each document name (paths sharing a
    name pool their words)."""
    return (corpus.select("doc", F.explode(F.array_distinct(vocabulary_pieces("text")))
                          .alias("word"))
            .distinct())


def language_scores(vocabulary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct words of each document found in each language's word list.

    The word list is small next to the corpus; adaptive execution broadcasts
    it when its measured size allows, otherwise both sides shuffle by word.
    """
    return (vocabulary.join(lexicon, "word").groupBy("doc", "language")
            .agg(F.count("*").alias("score")))


def detect_language(scores: DataFrame) -> DataFrame:
    """Best-scoring language per document; ties to the alphabetically first."""
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("language").alias("language")))
    return (scores.groupBy("doc").agg(best.alias("_b"))
            .select("doc", F.col("_b.language").alias("language"),
                    (-F.col("_b.neg")).alias("score")))


def language_passages(lines: DataFrame, lexicon: DataFrame, min_words: int = 3) -> DataFrame:
    """Runs of lines in one language, per document.

    A line's language is the one whose word list holds most of its distinct
    words, at least ``min_words``; lines without one don't interrupt a run.
    Lines meet their predecessors per block, so a long document is spread.
    """
    words_of = F.explode(F.array_distinct(vocabulary_pieces("value"))).alias("word")
    best = F.min(F.struct((-F.col("score")).alias("neg"), "language"))
    spoken = (lines.select("path", "line_no", words_of).join(lexicon, "word")
              .groupBy("path", "line_no", "language").agg(F.count("*").alias("score")).where(F.col("score") >= min_words)
              .groupBy("path", "line_no").agg(best.alias("best"))
              .select("path", "line_no", "best.language", F.floor(F.col("line_no") / LINE_BLOCK).alias("block")))
    after = previous_row(spoken, ["path"], "block", ["line_no"], ["language"])
    starts = after.withColumn("start", F.when(F.col("previous.language") == F.col("language"), 0).otherwise(1))
    return (running_sum(starts, ["path"], "block", ["line_no"], "start", out="passage")
            .groupBy("path", "passage", "language")
            .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
            .select("path", "first_line", "last_line", "language"))


def documents_per_language(detected: DataFrame) -> DataFrame:
    """Documents per detected language ranked by count, then language.

    The ranking window runs over one row per language.
    """
    counts = detected.groupBy("language").agg(F.count("*").alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.desc("documents"), "language"))
    return counts.select(rank.cast("bigint").alias("rank"), "language", "documents")


def word_frequency_by_language(lines: DataFrame, detected: DataFrame) -> DataFrame:
    """Word counts per detected language of the documents.

    Words are counted per document first (combined map-side), then joined
    to the one-row-per-document language table and summed per language.
    """
    per_doc = (words(lines, keep=["doc"]).groupBy("doc", "word")
               .agg(F.count("*").alias("_n")))
    return (per_doc.join(detected.select("doc", "language"), "doc")
            .groupBy("language", "word").agg(F.sum("_n").alias("count")))


def lexicon_candidates(vocabulary: DataFrame, detected: DataFrame, lexicon: DataFrame,
                       min_documents: int = 5, min_percent: int = 90) -> DataFrame:
    """Unlisted words that are typical of one language.

    A word is proposed if at least ``min_documents`` documents hold it and
    ``min_percent`` percent of them are in one language. Words without a letter
    are never proposed.
    """
    per_language = (vocabulary.where(F.col("word").rlike(r"\p{L}"))
                    .join(lexicon, "word", "left_anti").join(detected.select("doc", "language"), "doc")
                    .groupBy("word", "language").agg(F.count("*").alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("neg"), "language"))
    return (per_language.groupBy("word").agg(F.sum("n").alias("documents"), top.alias("top"))
            .select("word", "top.language", "documents", (-F.col("top.neg")).alias("language_documents"))
            .where((F.col("documents") >= min_documents)
                   & (F.col("language_documents") * 100 >= F.col("documents") * min_percent)))


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated number of distinct words from mergeable HLL sketches (~0.5% error)."""
    return words(lines).agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k))
                            .cast("double").alias("words_estimate"))


# ---------------------------------------------------------------------------
# Heavy hitters in one pass

def _python_tokens(value: str) -> list[str]:
    """Tokens as ``word_tokens`` makes them, in plain Python."""
    return value.translate(_PUNCT_TABLE).lower().split()


def _summaries(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        total = 0
        for pdf in batches:
            for value in pdf["value"]:
                toks = _python_tokens(value)
                total += len(toks)
                counts.update(toks)
            if len(counts) > 4 * capacity:
                counts = _prune(counts, capacity)
        counts = _prune(counts, capacity)
        yield pd.DataFrame({"word": list(counts) + [None],
                            "count": list(counts.values()) + [0],
                            "tokens": [0] * len(counts) + [total]})
    return run


def _prune(counts: Counter, capacity: int) -> Counter:
    """Misra-Gries reduction: keep at most ``capacity`` counters, lowering all
    by the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[capacity]
    return Counter({w: c - cut for w, c in counts.items() if c > cut})


def approx_top_words(lines: DataFrame, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Heavy-hitter words with estimated counts, from mergeable summaries.

    Each task keeps a Misra-Gries summary of ``1/error`` counters over its
    lines, so its memory is bounded whatever the vocabulary. Adding the
    summaries per word undercounts any word by at most ``error * N``
    (N = number of tokens) and never overcounts. Words whose estimate
    reaches ``(support - error) * N`` are reported: that includes every word
    with true count ``support * N`` and nothing below ``(support - error) * N``.
    """
    capacity = int(round(1 / error))
    parts = lines.select("value").mapInPandas(
        _summaries(capacity), "word string, count bigint, tokens bigint")
    # Token totals travel under a NULL word, so one aggregation (and one
    # Python pass, its shuffle being reused) yields both the counts and N.
    merged = parts.groupBy("word").agg(F.sum("count").alias("c"), F.sum("tokens").alias("t"))
    total = merged.where(F.col("word").isNull()).select("t").scalar()
    return (merged.where(F.col("word").isNotNull())
            .select("word", F.col("c").cast("double").alias("count_estimate"))
            .where(F.col("count_estimate") >= F.lit(support - error) * total))
