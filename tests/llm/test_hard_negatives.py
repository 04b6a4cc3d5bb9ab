"""Hard negatives against a scan of all rows, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<long>, score string, windows string"


def by_scan(rows, is_anchor):
    rows = {i: (label, np.array(v, object)) for i, label, v in rows}
    out = set()
    for a in filter(is_anchor, rows):
        label, vector = rows[a]
        scored = sorted((-int(v @ vector), i, other) for i, (other, v) in rows.items() if i != a and len(v) == len(vector))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 50 * -s <= 100 * -n <= 95 * -s]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("scale", [9, 2**28])
def test_equals_a_scan(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 90)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 25)
    rng = np.random.default_rng(4)
    centres = rng.integers(-scale, scale + 1, (6, 8))
    rows = []
    for i in range(400):
        v = centres[rng.integers(6)] + rng.integers(-scale // 8 - 1, scale // 8 + 2, 8)
        rows.append((i, int(rng.integers(3)), v.tolist()))
    rows += [(i, rows[1][1], rows[1][2]) for i in range(400, 520)] + [(520, 1, [0] * 8), (525, 2, [1, 2]), (530, 1, [3, 4]), (535, 9, [5] * 8)]
    odd = [(600, None, [1] * 8), (605, 1, None), (610, 1, [1, None] * 4), (None, 1, [1] * 8), (615, 1, []), rows[0], (*rows[5][:2], [2**40] * 8)]
    table = spark.createDataFrame([(*r, "other", "column") for r in rows + odd], SCHEMA)
    found = [tuple(r) for r in mining.hard_negatives(table, F.col("id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == by_scan(rows, lambda i: i % 5 == 0)


def test_bounds_leave_most_rows_of_close_anchors_unscored():
    """In tight clusters, a tree search must score far fewer rows than a scan."""
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1000, (20, 16))
    make = lambda n: np.round(centres[rng.integers(0, 20, n)] + rng.normal(0, 5, (n, 16)))
    anchors, rows = make(200), make(2000)

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    best = [[mining.Best(0, -mining.FARTHEST, mining.FARTHEST, 5)] for _ in anchors]
    label = np.zeros(2000, np.int64)
    mining.search_tree(anchors, label[:200], np.full(200, -1), best, rows.view(Counted), label, np.arange(2000), True)
    assert Counted.scored < 0.2 * 200 * 2000
    scores = anchors @ rows.T
    assert all(set(b[0].scores) <= set(s) and b[0].scores[0] == s.max() for b, s in zip(best, scores, strict=True))


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0
