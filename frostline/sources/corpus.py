"""Readers for text corpora and language word lists.

A corpus is a table of ``(path, text)``, one row per file. Documents are
keyed by their base name, as in a folder of text files read by name; the
path stays alongside because different folders may hold the same name.

A word list holds ``language,word`` lines. Only lines with exactly two
comma-separated fields count; both fields are trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.parsing import base_name
from frostline.functions.text import ANY_WHITESPACE, text_lines


def scan_corpus(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(doc, path, text)``: one row per file, doc = base name of the path."""
    return files.select(base_name(path).alias("doc"), F.col(path).alias("path"),
                        F.col(text).alias("text"))


def scan_text_lines(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(path, line_no, value)``: one row per line of every document."""
    return (files.select(F.col(path).alias("path"),
                         F.posexplode(text_lines(F.col(text))).alias("_pos", "value"))
            .select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value"))


def _strip_all(c):
    return F.regexp_replace(c, f"^{ANY_WHITESPACE}+|{ANY_WHITESPACE}+$", "")


def parse_lexicon(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct ``(word, language)`` pairs, lower-cased and trimmed."""
    fields = F.split(F.col(line), ",", -1)
    return (lines.where(F.size(fields) == 2)
            .select(F.lower(_strip_all(F.get(fields, 1))).alias("word"),
                    F.lower(_strip_all(F.get(fields, 0))).alias("language"))
            .where((F.col("word") != "") & (F.col("language") != ""))
            .distinct())
