"""Exact top-k search by integer inner product, pruned by score bounds.

MaxScore treats every dimension of a query as a term with a postings list and
an upper bound on what it can add to a score. The terms with the largest
bounds are essential: their postings are traversed for all candidates. The
others are probed only for candidates that can still reach the k-th best
score. Signed components are handled by measuring each one from the end of
its range that the query's sign favours least, so that every term adds a
non-negative amount.

Queries are compared in blocks with shards of the candidates; each pair of a
block and a shard is one bounded group, and the best rows of all shards are
merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16384
BLOCK_ROWS = 1024


def max_score(queries: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one shard for each query: query index, row index and
    score. A row is never returned for a query of the same id. Equal scores
    are ordered by row id."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order].astype(np.int64), row_ids[order]
    low, high = rows.min(axis=0), rows.max(axis=0)
    postings = np.ascontiguousarray(rows.T)
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    for q, query in enumerate(queries.astype(np.int64)):
        bound = np.abs(query) * (high - low)
        terms = np.argsort(-bound, kind="stable")
        worst = np.where(query >= 0, query * low, query * high)
        rest = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0]])
        # A full score of a few rows gives a first k-th best score.
        alive = np.flatnonzero(row_ids != query_ids[q])
        if not len(alive):
            continue
        essential = int(np.searchsorted(-rest, -rest[0] / 2)) + 1
        first = terms[:essential]
        partial = query[first] @ postings[first] + worst[terms[essential:]].sum()
        partial = partial[alive]
        if len(alive) > k:
            trial = np.argpartition(-partial, k - 1)[:k]
            floor = (rows[alive[trial]] @ query).min()
            keep = partial + rest[essential] >= floor
            alive, partial = alive[keep], partial[keep]
            step = essential
            while step < len(terms) and len(alive) > 4 * k:
                now = terms[step:step + 8]
                partial = partial + query[now] @ postings[now][:, alive] - worst[now].sum()
                step = min(step + 8, len(terms))
                keep = partial + rest[step] >= floor
                alive, partial = alive[keep], partial[keep]
        score = rows[alive] @ query
        best = np.lexsort((alive, -score))[:k]
        found.append((q, alive[best], score[best]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return (np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            order[np.concatenate([f[1] for f in found])], np.concatenate([f[2] for f in found]))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                        shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every query row of ``vectors`` (vec_id, embedding) the ``k`` other
    rows with the largest integer inner product.

    Components become floor(scale * x) in double precision. ``is_query``
    selects the queries; every row is a candidate. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query
    with fewer candidates gets them all.

    Rows without an id, or whose vector is NULL, empty or holds a NULL or
    non-finite component, take no part. Vectors of different lengths are
    compared over the dimensions both have. Rows sharing a vec_id are one
    another's own row and so never meet; a repeated query appears once.
    """
    usable = (F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    shards, blocks = -(-sizes["n"] // shard_rows) or 1, -(-sizes["q"] // block_rows) or 1

    def grid(df: DataFrame, own: str, n_own: int, other: str, n_other: int, queries: bool) -> DataFrame:
        return df.select("vec_id", "v", F.lit(queries).alias("asks"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {n_other - 1}L)")).alias(other))

    left = grid(rows.where("asks").dropDuplicates(["vec_id"]), "block", blocks, "shard", shards, True)
    right = grid(rows, "shard", shards, "block", blocks, False)

    def search(key, asked: pa.Table, table: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and table.num_rows:
            a, b = _matrix(asked["v"]), _matrix(table["v"])
            width = min(a.shape[1], b.shape[1])
            query_ids, ids = asked["vec_id"].to_numpy(), table["vec_id"].to_numpy()
            q, r, score = max_score(a[:, :width], b[:, :width], query_ids, ids, k)
            out = {"query_id": query_ids[q], "vec_id": ids[r], "score": score}
        return pa.table({n: pa.array(x, type=pa.int64()) for n, x in out.items()})

    best = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled with zeros."""
    lists = column.combine_chunks()
    values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), int(lengths.max())), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out
