"""Exact top-k search by inner product over sorted lists, without random access."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from jobpulse.llm.shared import stored

#: Vectors and queries that one task compares at a time.
BLOCK, QUERIES = 8192, 512


def best_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(row of queries, row of vectors) of all vectors that may be among each query's k best.

    Every dimension has a list of the vectors in order of that component. A query
    reads it from the top where its own component is positive and from the bottom
    where it is negative. After each stretch of reading, a vector's score lies between
    what was read plus the worst, and plus the last read value, of the lists in which
    it has not been met. Vectors whose upper bound is below the k-th lower bound are
    out; reading stops once few remain, and ties always remain.
    """
    n = len(vectors)
    order = np.sort(vectors, axis=0)
    place = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0, kind="stable")
    found, open_ = [], np.arange(len(queries))
    depth = max(1, n // 32)
    while len(open_):
        top, bottom = place >= n - depth, place < depth
        read = np.hstack([vectors * top, vectors * bottom])
        unread = np.hstack([~top, ~bottom]).astype(float)
        q = np.hstack([np.maximum(queries[open_], 0), np.minimum(queries[open_], 0)])
        known = q @ read.T
        low = known + (q * np.hstack([order[0], order[-1]])) @ unread.T
        high = known + (q * np.hstack([order[n - depth], order[depth - 1]])) @ unread.T
        itself = own[open_][:, None] == ids
        low[itself] = high[itself] = -np.inf
        least = np.partition(low, n - k, axis=1)[:, n - k] if n > k else np.full(len(open_), -np.inf)
        possible = (high >= least[:, None]) & ~itself
        ended = (possible.sum(axis=1) <= max(8 * k, n // 100)) | (depth == n)
        for row in np.flatnonzero(ended):
            found.append((open_[row], np.flatnonzero(possible[row])))
        open_ = open_[~ended]
        depth = min(n, 2 * depth)
    return found


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k vectors of the highest integer inner product, its own row excepted.

    Both tables hold vec_id and vector, an array of integers. Vectors and queries are
    dealt out to blocks of bounded size, each pair of blocks is searched by one task,
    and the blocks' winners are merged. Ties go to the smaller vec_id. The result is
    exact while scores stay below 2 ** 53.

    Returns query_id, rank (from 1), vec_id and score. Missing components of a shorter
    vector count as 0. Rows without vector or id take no part; an id that is repeated
    among the queries asks with its smallest vector.
    """
    vectors = stored(vectors.select("vec_id", "vector").dropna(), "vectors")
    queries = stored(queries.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    columns, rows = max(1, ceil(vectors.count() / BLOCK)), max(1, ceil(queries.count() / QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>"))
        )

    def matrix(rows: pd.Series, width: int) -> np.ndarray:
        return np.array([np.pad(np.asarray(x, np.float64), (0, width - len(x))) for x in rows]).reshape(len(rows), width)

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(there):
            width = max(map(len, [*asked.vector, *there.vector]))
            q, v = matrix(asked.vector, width), matrix(there.vector, width)
            own, ids = asked.vec_id.to_numpy(), there.vec_id.to_numpy()
            for row, possible in best_in_block(q, own, v, ids, min(k, len(v))):
                score = (v[possible] @ q[row]).astype(np.int64)
                best = np.lexsort((ids[possible], -score))[:k]
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[possible][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = dealt(queries, "row", rows, "column", columns).groupBy("column", "row")
    there = dealt(vectors, "column", columns, "row", rows).groupBy("column", "row")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.cogroup(there)
        .applyInPandas(compare, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scaled(embeddings: DataFrame, by: int = 256) -> DataFrame:
    """(vec_id, vector): components times `by`, rounded down to integers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * by))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return embeddings.filter(finite).select("vec_id", whole.alias("vector"))
