"""Exact top-k inner products over impact-ordered postings.

Every block of vectors has one posting list for each dimension, in descending
order of the component's size. A query takes segments of all lists together,
those of the highest impact first, and adds them to the vectors' accumulators.
What the postings not yet taken can add to or take from any score is bounded;
once that bound proves that few vectors can still be among the best k, these
are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEST = "query_id long, vec_id long, score long"
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null for a vector with a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    """Postings of one block of vectors, in descending order of impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.members = np.argsort(-np.abs(vectors), axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.members, axis=1)
        self.falling = -np.abs(self.values)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, without the query's own; ties to smaller ids."""
        scores = np.where(self.ids == query_id, np.iinfo(np.int64).min // 2, 0)
        used = np.flatnonzero(query)
        most = np.abs(query[used]) * -self.falling[used, 0]  # the highest impact of each list
        taken = np.zeros(len(used), np.int64)
        impact = int(most.max(initial=0))
        possible = np.arange(len(self.ids))
        while impact > 0:
            impact //= 4
            for i, d in enumerate(used):
                # All postings of this list with an impact above the new bound.
                stop = np.searchsorted(self.falling[d], -(impact // abs(query[d])), side="left")
                if stop > taken[i]:
                    at = slice(taken[i], stop)
                    scores[self.members[d, at]] += query[d] * self.values[d, at]
                    taken[i] = stop
            unseen = int(np.minimum(most, impact).sum())
            if len(scores) > k:
                kth = np.partition(scores, -k)[-k]
                possible = np.flatnonzero(scores >= kth - 2 * unseen)
                if len(possible) <= 16 * k:
                    break
        possible = possible[self.ids[possible] != query_id]
        exact = self.vectors[possible] @ query
        order = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][order], exact[order]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)  # shorter vectors end in zeros
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers below 2**31 in
    size. Rows where ``is_query`` holds are the queries, all rows but a query's
    own are its candidates. Null ids and vectors take no part, equal rows count
    once, and shorter vectors are filled up with zeros.
    """
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asks")).distinct()
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks = -(-size["n"] // VECTORS_PER_BLOCK) or 1
    groups = -(-size["asking"] // QUERIES_PER_BLOCK) or 1
    own = F.xxhash64("vec_id")

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(held):
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max())
                        for t in (asked, held))
            index = ImpactIndex(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
            queries = zip(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), strict=True)
            found = [(q, *index.best(q, vector, k)) for q, vector in queries]
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])
                                 if found else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([i for _, i, _ in found] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([s for _, _, s in found] or [[]]), pa.int64())})

    # Each block of queries meets each block of vectors in one task.
    asked = rows.where("asks").select(
        "vec_id", "vector", F.pmod(own, F.lit(groups)).alias("queries"),
        F.explode(numbers(blocks)).alias("block"))
    held = rows.select(
        "vec_id", "vector", F.explode(numbers(groups)).alias("queries"), F.pmod(own, F.lit(blocks)).alias("block"))
    best = (asked.groupBy("queries", "block").cogroup(held.groupBy("queries", "block"))
            .applyInArrow(search, BEST))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
