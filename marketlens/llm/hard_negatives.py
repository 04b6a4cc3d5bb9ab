"""Hard negatives of anchor vectors, by score bounds along a spanning tree of anchors.

A hard negative of an anchor and one of its positives has another label and a score
(inner product with the anchor) within a window below the positive's. Windows are
answered exactly, without scoring every row against every anchor: if c is a child of
the anchor p in the tree, the score of a row x with c is that with p, plus or minus
the length of the edge p-c times the norm of x. Only rows whose bounds still overlap
a window are scored, and their exact scores narrow the bounds of c's own children.

Anchors and rows are dealt into blocks by a hash, and a task holds one block of each.
A block of rows is copied once per block of anchors and the other way round, so blocks
are as large as memory allows; tables of up to ``BLOCK_ANCHORS`` anchors aren't copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

BLOCK_ANCHORS = 16_384
BLOCK_ROWS = 16_384
#: Anchors of one tree and rows whose bounds are held at once.
TREE = 512
STRETCH = 4_096
#: Sums of whole numbers below this are exact in double precision.
EXACT = 2.0**53
FARTHEST = 2**62


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Edges (parent, child, length) of a minimum spanning tree, parents first; the root is its own parent."""
    norms = np.einsum("ij,ij->i", points, points)
    waiting, gap, parent, new = np.ones(len(points), bool), np.full(len(points), np.inf), np.zeros(len(points), np.int64), 0
    for _ in range(len(points)):
        yield int(parent[new]), new, float(np.linalg.norm(points[new] - points[parent[new]]))
        waiting[new] = False
        apart = norms + norms[new] - 2 * (points @ points[new])
        closer = waiting & (apart < gap)
        gap[closer], parent[closer] = apart[closer], new
        new = int(np.argmin(np.where(waiting, gap, np.inf)))


class Best:
    """The first ``k`` rows of a score window, higher scores first, ties by smaller ids."""

    def __init__(self, key: int, low: int, high: int, k: int) -> None:
        self.key, self.low, self.high, self.k = key, low, high, k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def overlapping(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows that can still be among the first ``k``, by the bounds of their scores; those with ``low > high`` are out."""
        floor = self.low
        inside = low[(low >= floor) & (low <= high) & (high <= self.high)]
        if len(inside) >= self.k:
            floor = max(floor, np.partition(inside, -self.k)[-self.k])
        return (high >= floor) & (low <= self.high)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.k:
            self.low = int(self.scores[-1])


def search_tree(anchors: np.ndarray, labels: np.ndarray, own: np.ndarray, best: list[list[Best]],
                rows: np.ndarray, row_labels: np.ndarray, ids: np.ndarray, same_label: bool) -> None:
    """Add to the windows in ``best`` of each anchor what ``rows`` have for them."""
    points, plain = anchors.astype(np.float64), rows.astype(np.float64)
    norms = np.linalg.norm(plain, axis=1)
    # What rounding can add to a bound.
    slack = 1 + 1e-12 * norms * np.linalg.norm(points, axis=1).max()
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for parent, child, length in spanning_tree(points):
        if parent == child:
            low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
        else:
            reach = length * norms + slack
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
        allowed = ((row_labels == labels[child]) == same_label) & (ids != own[child])
        wanted = np.zeros(len(rows), bool)
        fit_low, fit_high = np.where(allowed, low, np.inf), np.where(allowed, high, -np.inf)
        for window in best[child]:
            wanted |= window.overlapping(fit_low, fit_high)
        # The root is scored against every row, so that its children have bounds to start from.
        picked = np.flatnonzero(wanted) if parent != child else np.arange(len(rows))
        scores = (rows[picked] @ anchors[child]).astype(np.int64)
        low[picked] = high[picked] = scores
        bounds[child] = low, high
        usable = allowed[picked]
        for window in best[child]:
            window.add(ids[picked[usable]], scores[usable])


def _search(k: int, same_label: bool):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if left.num_rows and right.num_rows:
            left = left.sort_by("label")
            numbers = lambda t, name: t.column(name).to_numpy()
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            anchors, rows = matrix(left), matrix(right)
            largest = float(np.abs(anchors).max()) * float(np.abs(rows).max()) * rows.shape[1]
            kind = np.float64 if largest < EXACT else object
            anchors, rows = anchors.astype(kind), rows.astype(kind)
            own, labels, ids, row_labels = numbers(left, "id"), numbers(left, "label"), numbers(right, "id"), numbers(right, "label")
            best = [[Best(w["key"], w["low"], w["high"], k) for w in windows] for windows in left.column("windows").to_pylist()]
            for at in range(0, len(anchors), TREE):
                tree = slice(at, at + TREE)
                for lo in range(0, len(rows), STRETCH):
                    part = slice(lo, lo + STRETCH)
                    search_tree(anchors[tree], labels[tree], own[tree], best[tree], rows[part], row_labels[part], ids[part], same_label)
            for anchor, windows in zip(own.tolist(), best, strict=True):
                for window in windows:
                    out[0] += [anchor] * len(window.ids)
                    out[1] += [window.key] * len(window.ids)
                    out[2] += window.ids.tolist()
                    out[3] += window.scores.tolist()
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["anchor_id", "key", "id", "score"])

    return run


def first_in_windows(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of ``vectors`` in every score window: ``anchor_id``, ``key``, ``rank``, ``id`` and ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of (``key``, ``low``,
    ``high``) with limits that count as inside. Rows have the anchor's label or, if
    ``same_label`` is false, another one.
    """
    # A small table is still dealt to all cores.
    row_blocks = max(vectors.count() // BLOCK_ROWS + 1, vectors.sparkSession.sparkContext.defaultParallelism)
    anchor_blocks = anchors.count() // BLOCK_ANCHORS + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1).cast("int")))
    rows = vectors.select("*", F.size("vector").alias("dims"), deal(row_blocks).alias("rows")).withColumn("anchors", every(anchor_blocks))
    asked = anchors.select("*", F.size("vector").alias("dims"), deal(anchor_blocks).alias("anchors")).withColumn("rows", every(row_blocks))
    # Both tables can come from one; renaming tells their columns apart.
    asked, keys = asked.toDF(*asked.columns), ["dims", "rows", "anchors"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_search(k, same_label), "anchor_id long, key long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _percent_below(score: Column, percent: int) -> Column:
    """Largest whole number that is at most ``percent`` of a score."""
    # Hundreds and the rest apart, as the whole product could overflow.
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * percent + F.call_function("div", rest * percent, F.lit(100))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """Hard negatives of every anchor and positive, as a row each.

    ``vectors`` has ``id``, ``label`` and ``vector`` (whole numbers); ``is_anchor`` is a
    condition on these. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores; for each, the first ``negatives`` rows of other labels are
    returned whose score is from ``lowest`` to ``highest`` percent of the positive's. Ties
    go to smaller ids, and there are fewer rows where fewer fit.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without an id, a label, a vector or one of its components
    take no part. Of rows that repeat an id, the one with the least label, then vector,
    counts. Vectors of different lengths aren't compared. Other columns are ignored.
    """
    usable = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"), "labelled-vectors")
    anchors = rows.where(is_anchor)

    window = lambda key, low, high: F.struct(key.alias("key"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = F.array(window(F.col("id"), F.lit(-FARTHEST), F.lit(FARTHEST)))
    near = stored(
        first_in_windows(anchors.withColumn("windows", anywhere), rows, positives, same_label=True)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(window(F.col("positive_id"), -_percent_below(-score, lowest), _percent_below(score, highest))).alias("windows"))
    found = first_in_windows(anchors.join(windows, "id"), rows, negatives, same_label=False)
    found = found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
