"""Jobs over a data folder: each reads whole tables, applies one operator and
returns its result. Tables are ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import (collocations, exact_dedup, line_dedup, packing, piece_transducer,
                           quality, shingle_join, suffix_model, token_files, top_k_search,
                           url_filter, vector_dedup)
from frostline.llm.shipping import ship_package
from frostline.session import run_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and summarise what they hold.

    One row per document, read back from the files: doc_id, start, n_tokens
    and the CRC-32 of its ids as unsigned 32-bit little-endian integers.
    """
    index = token_files.write_token_files(
        _table(spark, data_dir, "documents"), run_root(spark, "token-files"),
        _vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(index).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens.

    One row per piece of a document: its place in the document and in its
    sequence, and the CRC-32 of its ids.
    """
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


#: Site rules of the crawl: sections in one language of a few domains.
CRAWL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"),
               ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
               ("block", "com", "/de/"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL under the crawl's rules."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"),
                                  CRAWL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "pattern")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k_search.top_k_inner_product(
        _table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return vector_dedup.link_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents sharing 85% of their four-word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with each repeated line kept only where it first occurs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    fold = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 5 == 0, F.lit(False))
    scores = quality.score_quality(_table(spark, data_dir, "documents"),
                                   _table(spark, data_dir, "labels"), teaches=~fold("doc_id"))
    return scores.select("doc_id", fold("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out."""
    return suffix_model.score_documents(_table(spark, data_dir, "documents"),
                                        F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return piece_transducer.encode_pieces(_table(spark, data_dir, "documents"),
                                          _vocabulary("piece_bpe_32k.model"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most typical phrases of two to five words in every language."""
    return collocations.find_phrases(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when every text is kept once."""
    state = run_root(spark, "exact-dedup")
    # As a pattern, the path may also be that of a single file.
    exact_dedup.absorb_documents(spark, f"{data_dir.rstrip('/')}/documents[.]parquet", state)
    return exact_dedup.mark_copies(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                                   exact_dedup.first_copies(spark, state))
