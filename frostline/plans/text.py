"""Jobs over a text corpus (``corpus_files``) and a language word list
(``lexicon_lines``), each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import sqltext as q
from frostline.operators import text as tx
from frostline.session import output_root
from frostline.sources.corpus import parse_lexicon, scan_corpus as _scan_corpus, scan_text_lines as _lines
from frostline.sources.tables import read_raw, write_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "corpus_files")


def _text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(_files(spark, data_dir))


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lexicon(read_raw(spark, data_dir, "lexicon_lines"))


def _detected(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _scan_corpus(_files(spark, data_dir))
    scores = tx.language_scores(tx.document_vocabulary(corpus), _lexicon(spark, data_dir))
    return tx.detect_language(scores)


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_corpus(_files(spark, data_dir))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_lines(spark, data_dir)


def total_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.total_chars(_text_lines(spark, data_dir))


def char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.char_frequency(_text_lines(spark, data_dir))


def distinct_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.distinct_chars(tx.char_frequency(_text_lines(spark, data_dir)))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_frequency(_text_lines(spark, data_dir))


def top_chars(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return tx.top_n(tx.char_frequency(_text_lines(spark, data_dir)), "ch", n)


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return tx.top_n(tx.word_frequency(_text_lines(spark, data_dir)), "word", n)


def ingest_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lexicon(spark, data_dir)


def language_passages(spark: SparkSession, data_dir: str, min_words: int = 3) -> DataFrame:
    """Passages of one language each in documents that mix languages."""
    return tx.language_passages(_text_lines(spark, data_dir), _lexicon(spark, data_dir), min_words)


def document_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.document_vocabulary(_scan_corpus(_files(spark, data_dir)))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _scan_corpus(_files(spark, data_dir))
    return tx.language_scores(tx.document_vocabulary(corpus), _lexicon(spark, data_dir))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best language per document; writes the ``document_languages`` table."""
    return write_table(_detected(spark, data_dir),
                       f"{output_root(spark, data_dir)}/document_languages")


def documents_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.documents_per_language(_detected(spark, data_dir))


def word_frequency_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir)
    lines = _lines(files).withColumn("doc", F.substring_index("path", "/", -1))
    return tx.word_frequency_by_language(lines, _detected(spark, data_dir))


def lexicon_candidates(spark: SparkSession, data_dir: str, min_documents: int = 5,
                       min_percent: int = 90) -> DataFrame:
    """Words to propose for the language word list."""
    return tx.lexicon_candidates(document_vocabulary(spark, data_dir), _detected(spark, data_dir),
                                 _lexicon(spark, data_dir), min_documents, min_percent)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.approx_top_words(_text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.approx_distinct_words(_text_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what the jobs return.

SCAN_CORPUS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS doc, path, text FROM corpus_files
"""

TEXT_LINES_SQL = r"""
WITH a AS (
  SELECT path, CASE WHEN text = '' THEN []
                    WHEN regexp_matches(text, '(\r\n|\r|\n)$')
                    THEN list_slice(regexp_split_to_array(text, '\r\n|\r|\n'), 1,
                                    len(regexp_split_to_array(text, '\r\n|\r|\n')) - 1)
                    ELSE regexp_split_to_array(text, '\r\n|\r|\n') END AS arr
  FROM corpus_files)
SELECT path, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS value FROM a
"""

TOTAL_CHARS_SQL = f"""
SELECT CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS chars FROM ({TEXT_LINES_SQL})
"""

CHAR_FREQUENCY_SQL = f"""
SELECT ch, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '(?s).')) AS ch FROM ({TEXT_LINES_SQL}))
GROUP BY ch
"""

DISTINCT_CHARS_SQL = f"SELECT count(*) AS distinct_chars FROM ({CHAR_FREQUENCY_SQL})"

_WORDS = f"""
list_filter(regexp_split_to_array(lower(regexp_replace(value, '[[:punct:]]', ' ', 'g')),
                                  '{q.WS_CLASS}+'), lambda w: w <> '')
"""

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WORDS}) AS word FROM ({TEXT_LINES_SQL})) GROUP BY word
"""

TOP_CHARS_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, ch) AS rank, ch, count
               FROM ({CHAR_FREQUENCY_SQL})) WHERE rank <= 20
"""

TOP_WORDS_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
               FROM ({WORD_FREQUENCY_SQL})) WHERE rank <= 20
"""

LEXICON_SQL = f"""
SELECT DISTINCT lower({q.strip_ws('fs[2]')}) AS word, lower({q.strip_ws('fs[1]')}) AS language
FROM (SELECT string_split(line, ',') AS fs FROM lexicon_lines)
WHERE len(fs) = 2 AND {q.strip_ws('fs[1]')} <> '' AND {q.strip_ws('fs[2]')} <> ''
"""

DOCUMENT_VOCABULARY_SQL = f"""
SELECT DISTINCT doc, word FROM (
  SELECT regexp_extract(path, '[^/]*$') AS doc,
         unnest(list_filter(
           regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]', ' ', 'g')), '[ \\t\\r\\n]+'),
           lambda w: w <> '' AND NOT regexp_full_match(w, '{q.WS_CLASS}+'))) AS word
  FROM corpus_files)
"""

LANGUAGE_PASSAGES_SQL = f"""
WITH w AS (SELECT DISTINCT path, line_no, unnest(list_filter(
             regexp_split_to_array(lower(regexp_replace(value, '[[:punct:]]', ' ', 'g')), '[ \\t\\r\\n]+'),
             lambda w: w <> '' AND NOT regexp_full_match(w, '{q.WS_CLASS}+'))) AS word FROM ({TEXT_LINES_SQL})),
s AS (SELECT path, line_no, language, count(*) AS n FROM w JOIN ({LEXICON_SQL}) USING (word) GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY n DESC, language) AS k FROM s WHERE n >= 3),
g AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no)
             - row_number() OVER (PARTITION BY path, language ORDER BY line_no) AS run FROM b WHERE k = 1)
SELECT path, min(line_no) AS first_line, max(line_no) AS last_line, language FROM g GROUP BY path, language, run
"""

LANGUAGE_SCORES_SQL = f"""
SELECT v.doc, l.language, count(*) AS score
FROM ({DOCUMENT_VOCABULARY_SQL}) v JOIN ({LEXICON_SQL}) l USING (word)
GROUP BY v.doc, l.language
"""

DETECT_LANGUAGE_SQL = f"""
SELECT doc, language, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY score DESC, language) AS r
  FROM ({LANGUAGE_SCORES_SQL}))
WHERE r = 1
"""

DOCUMENTS_PER_LANGUAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, language) AS rank, language,
       count(*) AS documents
FROM ({DETECT_LANGUAGE_SQL}) GROUP BY language
"""

WORD_FREQUENCY_BY_LANGUAGE_SQL = f"""
SELECT d.language, w.word, count(*) AS count
FROM (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest({_WORDS}) AS word
      FROM ({TEXT_LINES_SQL})) w
JOIN ({DETECT_LANGUAGE_SQL}) d USING (doc)
GROUP BY d.language, w.word
"""

LEXICON_CANDIDATES_SQL = rf"""
WITH c AS (SELECT word, language, count(*) AS n
           FROM ({DOCUMENT_VOCABULARY_SQL}) JOIN ({DETECT_LANGUAGE_SQL}) USING (doc)
           WHERE regexp_matches(word, '\p{{L}}') AND word NOT IN (SELECT word FROM ({LEXICON_SQL}))
           GROUP BY word, language),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY word) AS BIGINT) AS documents,
             row_number() OVER (PARTITION BY word ORDER BY n DESC, language) AS k FROM c)
SELECT word, language, documents, n AS language_documents FROM r
WHERE k = 1 AND documents >= 5 AND n * 100 >= documents * 90
"""
