"""Exact search for the largest inner products, with norm-bucketed pruning.

Candidates are dealt into slices and queries into blocks; each pair of them is one task.
A task takes its candidates in buckets of falling length.  What a query still needs from
a bucket is a cosine: its k-th best score so far over the product of the lengths.  Above
one, the bucket is skipped.  A high cosine confines one coordinate of the candidates to a
narrow range; a low one only asks for a least length.  Products of what is left are
computed in full, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.llm.vectors import finite, matrix

SLICE_ROWS = 4096  # candidates in a task
BLOCK_ROWS = 16_384  # queries in a task
BUCKET_ROWS = 256
NARROW = 0.8  # from this cosine on, a coordinate's range prunes more than the length does


def _in_range(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors whose coordinate at the query's largest one allows the cosine."""
    at = np.abs(query).argmax()
    middle, width = cosine * query[at], np.sqrt(max(0.0, (1 - cosine**2) * (1 - query[at] ** 2)))
    # A query closer to the axis than the cosine asks for also allows everything up to the axis itself.
    low = -1.0 if -query[at] > cosine else middle - width
    high = 1.0 if query[at] > cosine else middle + width
    return np.flatnonzero((units[:, at] >= low - 1e-9) & (units[:, at] <= high + 1e-9))


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest products of each query and their ids, the smaller id first among equals.

    Repeated rows of an id give one result for each different product.
    ``own``: id that each query must not find.  A missing result has the id -1.
    """
    # One whole number holds a score and, inverted, the place of its id.
    named, place = np.unique(ids, return_inverse=True)
    count = len(named)
    length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-length, kind="stable")
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    for at in range(0, len(order), BUCKET_ROWS):
        bucket = order[at : at + BUCKET_ROWS]
        reach = query_length * length[bucket[0]]
        least = np.where(best[:, 0] == none, -np.inf, best[:, 0] // count)
        cosine = np.where(reach > 0, least / np.maximum(reach, 1e-300), np.sign(least))
        open_queries = np.flatnonzero(cosine <= 1 + 1e-9)
        units = vectors[bucket] / np.maximum(length[bucket], 1e-300)[:, None]
        narrow = (cosine[open_queries] >= NARROW) & (reach[open_queries] > 0)
        work = [(open_queries[~narrow], None)] * (not narrow.all()) + [(q[None], q) for q in open_queries[narrow]]
        for some, alone in work:
            chosen = bucket
            if alone is not None:
                chosen = bucket[_in_range(queries[alone] / query_length[alone], units, cosine[alone])]
            else:  # shorter candidates cannot reach the least score that any of these queries needs
                needed = np.min(least[some] / np.maximum(query_length[some], 1e-300))
                chosen = bucket[length[bucket] >= needed * (1 - 1e-9)]
            if not len(chosen):
                continue
            keys = (queries[some] @ vectors[chosen].T).astype(np.int64) * count + (count - 1 - place[chosen])
            keys[own[some][:, None] == ids[chosen]] = none
            merged = np.concatenate([best[some], keys], axis=1)
            if count < len(ids):  # some ids have several rows; equal products of one take one place
                merged.sort(axis=1)
                merged[:, :-1][merged[:, :-1] == merged[:, 1:]] = none
            best[some] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
    best = best[:, ::-1]
    return best // count, np.where(best == none, -1, named[count - 1 - best % count])


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        vectors, ids = matrix(table["vector"]).astype(np.float64), table["id"].to_numpy()
        queries = ids[asks]
        if asks.all() or not len(queries):
            queries, scores, found = queries[:0], np.zeros((0, k), np.int64), np.zeros((0, k), np.int64)
        else:
            scores, found = best_products(vectors[asks], queries, vectors[~asks], ids[~asks], k)
        rows = pa.table({"query_id": np.repeat(queries, k), "vec_id": found.ravel(), "score": scores.ravel()})
        return rows.filter(pa.array(found.ravel() >= 0))

    return run


def search(vectors: DataFrame, k: int) -> DataFrame:
    """For every row with ``asks`` the ``k`` rows with the largest inner products.

    ``vectors``: id (0 or more, not null), vector (array of whole numbers), asks (boolean).
    Products stay exact up to 2^53 over the number of rows in a slice.  Only vectors of
    equal dimension meet; a row is never found by a query with its own id.  Returns
    query_id, rank (from 1), vec_id and score; equal scores are ranked by vec_id.
    """
    sizes = vectors.agg(F.count("*"), F.count_if("asks")).first()
    slices, blocks = 1 + sizes[0] // SLICE_ROWS, 1 + sizes[1] // BLOCK_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    known = vectors.select("id", "vector", F.size("vector").alias("dim"), "asks")
    candidates = known.withColumn("asks", F.lit(False)).withColumn("slice", part(slices)).withColumn("block", every(blocks))
    queries = known.where("asks").withColumn("slice", every(slices)).withColumn("block", part(blocks))
    found = candidates.union(queries).groupBy("dim", "slice", "block").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best products for every fiftieth vector, on components in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").where(finite("embedding") & F.col("vec_id").isNotNull())
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select(F.col("vec_id").alias("id"), steps.alias("vector"), (F.col("vec_id") % 50 == 0).alias("asks"))
    return search(stored(vectors, "stepped-vectors"), 5)
