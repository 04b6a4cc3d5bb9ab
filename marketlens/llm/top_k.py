"""Exact nearest vectors by inner product with a threshold algorithm over sorted lists.

Vectors are dealt into blocks of rows; a block sorts its values per dimension. For a
query the lists are read from their best ends, a stretch at a time: vectors met on the
way are scored in full, and what any unmet vector could still reach is bounded by the
sum of the products at the current depth. Reading stops when that bound is below the
k-th best score, so nothing is approximated. The best of all blocks are merged at the end.

Queries come in blocks too. A task holds one block of each kind, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
STRETCH = 64
EXACT = 2.0**53


def threshold_top_k(rows: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows for ``query``, ties to smaller ids; ``own`` is left out.

    ``order[d]`` lists the rows by ascending value of dimension d.
    """
    n, dims = len(rows), np.flatnonzero(query)
    met, at, step = np.zeros(n, bool), 0, STRETCH
    best_ids, best_scores = ids[:0], np.zeros(0, rows.dtype)
    up, down = dims[query[dims] > 0], dims[query[dims] < 0]
    while at < n:
        to = min(at + step, n) if len(dims) else n
        now = np.zeros(n, bool)
        if len(dims):
            now[order[up, n - to:n - at].ravel()] = True
            now[order[down, at:to].ravel()] = True
        else:
            now[:] = True
        new = np.flatnonzero(now & ~met)
        met[new] = True
        new = new[ids[new] != own]
        all_ids, scores = np.concatenate([best_ids, ids[new]]), np.concatenate([best_scores, rows[new] @ query])
        first = np.lexsort((all_ids, -scores))[:k]
        best_ids, best_scores = all_ids[first], scores[first]
        bound = (rows[order[up, n - to], up] @ query[up] + rows[order[down, to - 1], down] @ query[down]) if len(dims) else 0
        if len(best_ids) == k and best_scores[-1] > bound:
            break
        at, step = to, step * 2
    return best_ids, best_scores


def _search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if left.num_rows and right.num_rows:
            matrix = lambda t: t.column("vector").combine_chunks().values.to_numpy().reshape(t.num_rows, -1)
            queries, rows = matrix(left), matrix(right)
            ids = right.column("id").to_numpy()
            largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
            kind = np.float64 if largest < EXACT else object
            order = np.argsort(rows, axis=0, kind="stable").T.copy()
            rows, queries = rows.astype(kind), queries.astype(kind)
            for own, query in zip(left.column("id").to_pylist(), queries, strict=True):
                found, scores = threshold_top_k(rows, ids, order, query, own, k)
                out[0] += [own] * len(found)
                out[1] += found.tolist()
                out[2] += [int(s) for s in scores]
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector`` (array of whole numbers). A query never finds
    its own id; ties go to the smaller id. Rows without an id, a vector or one of its
    components take no part, and vectors of different lengths aren't compared. Fewer
    than ``k`` candidates give that many rows.
    """
    usable = lambda df: df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(
        "id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").withColumn("dims", F.size("vector"))
    vectors, queries = usable(vectors), usable(queries)
    row_blocks = vectors.count() // BLOCK_ROWS + 1
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1).cast("int")))
    rows = vectors.withColumn("row_block", deal(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", deal(query_blocks)).withColumn("row_block", every(row_blocks))
    keys = ["dims", "row_block", "query_block"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
