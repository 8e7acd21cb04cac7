"""Relational operators on bags of integers: statistics, folds, filters,
ordered and sampled subsets, and set algebra.

A bag table has a ``bag`` name column and a nullable ``value`` column. NULL
values are ignored by statistics and folds and compare equal to each other
in set operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEFT, RIGHT = "left", "right"

# The pandas functions below run in Python workers; shipping this module by
# value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def summary_stats(bags: DataFrame) -> DataFrame:
    """min, max, mean, count and sum of each bag's non-NULL values."""
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    return (bags.groupBy("bag")
            .agg(F.min("value").alias("min"), F.max("value").alias("max"),
                 (total.cast("double") / F.count("value")).alias("avg"),
                 F.count("value").alias("count"), total.cast("bigint").alias("sum")))


def count_and_max(bags: DataFrame) -> DataFrame:
    return bags.groupBy("bag").agg(F.count("*").alias("rows"), F.max("value").alias("max"))


def project_reciprocal(bags: DataFrame) -> DataFrame:
    """Every row with ``1.0 / value``; NULL for NULL or zero."""
    return bags.select("bag", "value",
                       F.try_divide(F.lit(1.0), F.col("value")).alias("reciprocal"))


def reciprocal_sum(bags: DataFrame) -> DataFrame:
    return (project_reciprocal(bags).groupBy("bag")
            .agg(F.sum("reciprocal").alias("reciprocal_sum")))


def filter_divisible(bags: DataFrame, divisors: Sequence[int] = (5, 7)) -> DataFrame:
    cond = F.col("value").isNotNull()
    for d in divisors:
        cond = cond & (F.col("value") % int(d) == 0)
    return bags.where(cond).select("bag", "value")


def take_ordered(bags: DataFrame, n: int = 10) -> DataFrame:
    """Each bag's ``n`` smallest values with repeats, ranked 1..n.

    A ``row_number() <= n`` filter lets Spark keep only the first ``n`` rows
    of every bag in each input partition before the shuffle.
    """
    w = Window.partitionBy("bag").orderBy("value")
    return (bags.where(F.col("value").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("bag", F.col("rank").cast("bigint").alias("rank"), "value"))


def preview_rows(bags: DataFrame, n: int = 5) -> DataFrame:
    return bags.select("bag", "value").limit(n)


def sample_fixed_size(bags: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of exactly ``min(n, rows)`` rows.

    Every input row gets a pseudo-random key in [0, 1) and the ``n`` rows with
    the smallest keys win. Rows with equal content are indistinguishable, so
    each group of ``c`` equal rows draws the ``min(c, n)`` smallest of ``c``
    uniform keys directly from their order statistics: the result is the same
    as keying every copy, but a group repeated a million times costs ``n``
    keys instead of a million. Keys depend only on the seed, the row content
    and the copy number, never on partitioning.
    """
    groups = bags.groupBy("bag", "value").agg(F.count("*").alias("_c"))
    m = F.least(F.col("_c"), F.lit(n))

    def uniform(i):
        h = F.xxhash64(F.lit(seed), F.col("bag"), F.col("value"), i)
        return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)

    # Order statistics of c uniforms: u_i = 1 - (1 - u_{i-1}) * v_i^(1/(c-i+1)).
    keys = F.aggregate(
        F.sequence(F.lit(1), m), F.array().cast("array<double>"),
        lambda acc, i: F.concat(acc, F.array(
            1 - (1 - F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)))
            * F.pow(uniform(i), 1.0 / (F.col("_c") - i + 1)))))
    return (groups.where(F.col("_c") > 0)
            .select("bag", "value", F.explode(keys).alias("_k"))
            .orderBy("_k", "bag", "value").limit(n)
            .select("bag", "value"))


def distinct_rows(bags: DataFrame) -> DataFrame:
    return bags.select("bag", "value").distinct()


def _side(bags: DataFrame, name: str) -> DataFrame:
    return bags.where(F.col("bag") == name).select("value")


def set_intersect(bags: DataFrame) -> DataFrame:
    """Distinct values in both bags (NULL matches NULL)."""
    return _side(bags, LEFT).intersect(_side(bags, RIGHT))


def set_union(bags: DataFrame) -> DataFrame:
    return _side(bags, LEFT).union(_side(bags, RIGHT)).distinct()


def set_union_all(bags: DataFrame) -> DataFrame:
    return _side(bags, LEFT).unionAll(_side(bags, RIGHT))


def _minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose value is nowhere in ``b``, repeats kept (NULL-safe).

    ``b`` is reduced to its distinct values first, so the anti join only
    meets each right-hand value once.
    """
    right = b.distinct().withColumnRenamed("value", "_v")
    return a.join(right, a["value"].eqNullSafe(right["_v"]), "left_anti")


def set_difference(bags: DataFrame) -> DataFrame:
    left, right = _side(bags, LEFT), _side(bags, RIGHT)
    return (_minus(left, right).select(F.lit("left_minus_right").alias("direction"), "value")
            .unionByName(_minus(right, left)
                         .select(F.lit("right_minus_left").alias("direction"), "value")))


# ---------------------------------------------------------------------------
# Exact product

def _tree_product(parts: list[int]) -> int:
    """Product of many integers, multiplying neighbours level by level so that
    operands grow evenly (much faster than a running product for big ones)."""
    while len(parts) > 1:
        parts = [parts[i] * parts[i + 1] if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0] if parts else 1


def _product_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Multiply ``value ** copies`` per bag within one partition."""
    acc: dict[str, list[int]] = {}
    for pdf in batches:
        for bag, value, copies in zip(pdf["bag"], pdf["value"], pdf["copies"]):
            acc.setdefault(bag, []).append(int(value) ** int(copies))
    yield pd.DataFrame({"bag": list(acc),
                        "partial": [_to_bytes(_tree_product(v)) for v in acc.values()]})


def _to_bytes(v: int) -> bytes:
    return v.to_bytes(max(1, (v.bit_length() + 8) // 8), "big", signed=True)


def _from_bytes(b: bytes) -> int:
    return int.from_bytes(b, "big", signed=True)


def _combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Multiply the partial products of one bag."""
    sys.set_int_max_str_digits(0)
    text = str(_tree_product([_from_bytes(b) for b in pdf["partial"]]))
    return pd.DataFrame({"bag": [pdf["bag"].iloc[0]], "product": [text],
                         "digits": [len(text.lstrip("-"))]})


def exact_product(bags: DataFrame) -> DataFrame:
    """Exact product of each bag's non-NULL values as a decimal string.

    Values are first counted (``value -> copies``), so a value repeated many
    times costs one power instead of many multiplications. Each partition
    multiplies its powers in Python integers (Arrow batches in, one partial
    per bag out), and the partials of a bag, at most one per partition, are
    multiplied in a final step. A bag holding a zero is '0' without any
    multiplication; a bag without values is '1'.
    """
    nonnull = bags.where(F.col("value").isNotNull())
    counted = nonnull.groupBy("bag", "value").agg(F.count("*").alias("copies"))
    has_zero = (counted.groupBy("bag")
                .agg(F.max((F.col("value") == 0).cast("int")).alias("_zero")))
    powers = counted.join(has_zero.where("_zero = 0").select("bag"), "bag", "left_semi")
    partials = powers.mapInPandas(_product_of_partition, "bag string, partial binary")
    products = partials.groupBy("bag").applyInPandas(
        _combine, "bag string, product string, digits bigint")
    zeros = has_zero.where("_zero = 1").select(
        "bag", F.lit("0").alias("product"), F.lit(1).cast("bigint").alias("digits"))
    all_bags = bags.select("bag").distinct()
    return (all_bags.join(products.unionByName(zeros), "bag", "left")
            .select("bag", F.coalesce("product", F.lit("1")).alias("product"),
                    F.coalesce("digits", F.lit(1).cast("bigint")).alias("digits")))
