"""Jobs over the two bags of integers in ``number_bags``, each taking
``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import bags as b
from frostline.sources.tables import read_raw

# Seed of the fixed-size sample when none is given.
DEFAULT_SEED = 42


def _bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "number_bags").select("bag", "value")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.summary_stats(_bags(spark, data_dir))


def count_and_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.count_and_max(_bags(spark, data_dir))


def project_reciprocal(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.project_reciprocal(_bags(spark, data_dir))


def reciprocal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.reciprocal_sum(_bags(spark, data_dir))


def exact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.exact_product(_bags(spark, data_dir))


def filter_divisible(spark: SparkSession, data_dir: str,
                     divisors: Sequence[int] = (5, 7)) -> DataFrame:
    return b.filter_divisible(_bags(spark, data_dir), divisors)


def take_ordered(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return b.take_ordered(_bags(spark, data_dir), n)


def sample_fixed_size(spark: SparkSession, data_dir: str, n: int = 10,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    return b.sample_fixed_size(_bags(spark, data_dir), n, seed)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return b.preview_rows(_bags(spark, data_dir), n)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.distinct_rows(_bags(spark, data_dir))


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.set_intersect(_bags(spark, data_dir))


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.set_union(_bags(spark, data_dir))


def set_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.set_union_all(_bags(spark, data_dir))


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.set_difference(_bags(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``number_bags`` table, stating what the
# jobs above return.

SUMMARY_STATS_SQL = """
SELECT bag, min(value) AS min, max(value) AS max,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg,
       count(value) AS count, CAST(sum(value) AS BIGINT) AS sum
FROM number_bags GROUP BY bag
"""

COUNT_AND_MAX_SQL = """
SELECT bag, count(*) AS rows, max(value) AS max FROM number_bags GROUP BY bag
"""

PROJECT_RECIPROCAL_SQL = """
SELECT bag, value, CASE WHEN value <> 0 THEN 1.0 / value END AS reciprocal FROM number_bags
"""

RECIPROCAL_SUM_SQL = """
SELECT bag, sum(CASE WHEN value <> 0 THEN 1.0 / value END) AS reciprocal_sum
FROM number_bags GROUP BY bag
"""

FILTER_DIVISIBLE_SQL = """
SELECT bag, value FROM number_bags
WHERE value IS NOT NULL AND value % 5 = 0 AND value % 7 = 0
"""

TAKE_ORDERED_SQL = """
SELECT bag, rank, value FROM (
  SELECT bag, value, row_number() OVER (PARTITION BY bag ORDER BY value) AS rank
  FROM number_bags WHERE value IS NOT NULL)
WHERE rank <= 10
"""

DISTINCT_ROWS_SQL = """
SELECT DISTINCT bag, value FROM number_bags
"""

SET_INTERSECT_SQL = """
SELECT value FROM number_bags WHERE bag = 'left'
INTERSECT
SELECT value FROM number_bags WHERE bag = 'right'
"""

SET_UNION_SQL = """
SELECT value FROM number_bags WHERE bag = 'left'
UNION
SELECT value FROM number_bags WHERE bag = 'right'
"""

SET_UNION_ALL_SQL = """
SELECT value FROM number_bags WHERE bag = 'left'
UNION ALL
SELECT value FROM number_bags WHERE bag = 'right'
"""

SET_DIFFERENCE_SQL = """
SELECT 'left_minus_right' AS direction, l.value FROM number_bags l
WHERE l.bag = 'left' AND NOT EXISTS (
  SELECT 1 FROM number_bags r WHERE r.bag = 'right' AND r.value IS NOT DISTINCT FROM l.value)
UNION ALL
SELECT 'right_minus_left' AS direction, r.value FROM number_bags r
WHERE r.bag = 'right' AND NOT EXISTS (
  SELECT 1 FROM number_bags l WHERE l.bag = 'left' AND l.value IS NOT DISTINCT FROM r.value)
"""
