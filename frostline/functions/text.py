"""Tokenisers for the text jobs.

Two tokenisers exist on purpose:

* ``word_tokens`` splits at runs of any Unicode whitespace, the way Python's
  ``str.split()`` does. Java's ``White_Space`` property lacks the separators
  U+001C..U+001F, which Python treats as whitespace, so they are added.
* ``vocabulary_pieces`` splits only at blank, tab, CR and LF and then drops
  pieces made only of whitespace; pieces may keep e.g. a no-break space.

Both first replace every ASCII punctuation character by a blank, so
"Don't" becomes "don" and "t", while non-ASCII punctuation stays in words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.parsing import col_of

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"\p{Punct}"
# Python's notion of whitespace: Unicode White_Space plus U+001C..U+001F.
ANY_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Blank, tab, carriage return and line feed only.
BASIC_WHITESPACE = r"[ \t\r\n]"
# Line terminators: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def without_punctuation(c) -> Column:
    return F.regexp_replace(col_of(c), ASCII_PUNCT, " ")


def word_tokens(c) -> Column:
    """Array of lower-cased words of a line; empty tokens removed."""
    pieces = F.split(F.lower(without_punctuation(c)), ANY_WHITESPACE + "+")
    return F.filter(pieces, lambda w: w != "")


def vocabulary_pieces(c) -> Column:
    """Array of lower-cased pieces split at blank, tab, CR and LF only.

    Pieces that are empty or consist only of whitespace are removed.
    """
    pieces = F.split(F.lower(without_punctuation(c)), BASIC_WHITESPACE + "+")
    return F.filter(
        pieces, lambda w: (w != "") & ~w.rlike("^" + ANY_WHITESPACE + "+$"))


def code_points(c) -> Column:
    """Array of the Unicode code points of a string, each as a string."""
    return F.regexp_extract_all(col_of(c), F.lit("(?s)."), 0)


def text_lines(text) -> Column:
    """Lines of a text; a terminator at the very end starts no new line.

    An empty text has no lines; empty lines in between are kept as ''.
    """
    text = col_of(text)
    pieces = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"(\r\n|\r|\n)\z")
    n = F.size(pieces) - F.when(ends_with_break, 1).otherwise(0)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.slice(pieces, 1, n))
