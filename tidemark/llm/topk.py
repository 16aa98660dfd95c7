"""Exact search for the highest inner products by no-random-access aggregation.

In each block of candidates every dimension is a list sorted by component. A query reads the lists in
step, each from the end that adds most to its score, and keeps for every candidate a lower and an
upper bound from what was read. Candidates whose upper bound is below the k-th lower bound are out.
When few are left, or half of each list is read, the rest get their final scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

FOUND = "query_id long, query_key long, vec_id long, score long"


class SortedLists:
    """A block's vectors (whole numbers) with the order of each dimension, highest component first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors.astype(np.float64), np.argsort(-vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Numbers of all vectors that can be among the k highest inner products with ``query``."""
        n, dims = self.vectors.shape
        every = np.arange(n)
        if n <= k or dims == 0:
            return every
        up = query >= 0
        worst = np.where(up, self.sorted[-1], self.sorted[0]) * query
        low, high, done, depth = np.full(n, worst.sum()), np.zeros(n), 0, max(k, n // 16)
        left = every  # of a few candidates, all stay: k is over half of them
        while depth <= n // 2:
            # Read rows done to depth of each list, from its top or, for negative weights, its bottom.
            at = np.where(up, np.arange(done, depth)[:, None], n - 1 - np.arange(done, depth)[:, None])
            who, gain = np.take_along_axis(self.order, at, 0), np.take_along_axis(self.sorted, at, 0) * query
            low += np.bincount(who.ravel(), (gain - worst).ravel(), n)
            edge = gain[-1]
            # Unread components add at most what was read last: start from that for all, correct what is known.
            seen_at = np.where(up, np.arange(depth)[:, None], n - 1 - np.arange(depth)[:, None])
            known = np.bincount(np.take_along_axis(self.order, seen_at, 0).ravel(), np.broadcast_to(edge - worst, (depth, dims)).ravel(), n)
            high = low + (edge - worst).sum() - known
            left = np.flatnonzero(high >= np.partition(low, n - k)[n - k])
            if len(left) <= n // 8:
                return left
            done, depth = depth, depth * 4
        return left


def block_search(k: int):
    """Top k of one block of candidates for one block of queries; a query's own row is left out once."""

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, keys = rows["vec_id"].astype("Int64"), rows["key"].to_numpy()
            order = ids.fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
            lists = SortedLists(np.stack(rows["vector"].to_numpy()))
            for query_id, key, vector in zip(queries["vec_id"], queries["key"], queries["vector"], strict=True):
                vector = np.asarray(vector, np.float64)
                at = lists.candidates(vector, k + 1)
                at = at[keys[at] != key]
                score = (lists.vectors[at] @ vector).astype(np.int64)
                best = np.lexsort((order[at], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "query_key": key, "vec_id": ids.iloc[at[best]].array, "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256, query_rows: int = 4096, block_rows: int = 16384) -> DataFrame:
    """The k highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors``: vec_id, embedding. Components become floor(scale * x). Queries are the rows whose vec_id is
    divisible by ``every``; candidates are all rows but the query's own. Ties go to the smaller vec_id, null last.
    Vectors that are null or hold a null, NaN or infinite component take no part; vectors of different
    lengths aren't compared. A repeated row is a row of its own. No rows give no rows.

    Blocks hold about ``block_rows`` candidates and ``query_rows`` queries, whatever the size of the table.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull()).where(finite).select("vec_id", whole.alias("vector"), F.size("embedding").alias("dims"))
    rows = stored(rows.withColumn("key", F.monotonically_increasing_id()), "vectors")
    queries = rows.where(F.col("vec_id") % every == 0)
    total, asked = rows.count(), queries.count()
    blocks, parts = max(1, -(-total // block_rows)), max(1, -(-asked // query_rows))
    own_block, own_part = F.pmod(F.xxhash64("key"), F.lit(blocks)), F.pmod(F.xxhash64("key"), F.lit(parts))
    group = ["dims", "block", "part"]
    asking = queries.withColumn("part", own_part).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked_of = rows.withColumn("block", own_block).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = asking.groupBy(*group).cogroup(asked_of.groupBy(*group)).applyInPandas(block_search(k), FOUND)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth vector."""
    return top_products(table(spark, folder, "embeddings"))
