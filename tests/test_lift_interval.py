"""Intervals of the channel lift against plain redraws in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.jobs.channel import videos
from marketlens.plans.lift_interval import lift_intervals

SCHEMA = "channel_id string, period string, impressions bigint, ctr_percent double"


def _rate(rows: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return (rows[..., 0] * rows[..., 1]).sum(-1) / rows[..., 0].sum(-1)


def _redraws(before: np.ndarray, after: np.ndarray, n: int = 40_000) -> np.ndarray:
    random = np.random.default_rng(7)
    b, a = (_rate(side[random.integers(0, len(side), (n, len(side)))]) for side in (before, after))
    with np.errstate(all="ignore"):
        lifts = 100 * (a - b) / b
    return lifts[np.isfinite(lifts)]


def _within_allowed_error(lifts: np.ndarray, low: float, high: float) -> bool:
    slack = 1e-9
    return ((lifts <= low + slack).mean() >= 0.01 and (lifts < low - slack).mean() <= 0.04
            and (lifts >= high - slack).mean() >= 0.01 and (lifts > high + slack).mean() <= 0.04)


@pytest.mark.parametrize("slice_rows", [4096, 40])
def test_bounds_match_plain_redraws(spark, slice_rows):
    random = np.random.default_rng(3)
    sides = {(c, p): np.column_stack([random.lognormal(8, 1.5, n).astype(int), random.uniform(1, 9, n).round(2)])
             for c, n in (("few", 4), ("some", 30), ("many", 400)) for p in ("Before", "After")}
    rows = [(c, p, int(i), float(r)) for (c, p), side in sides.items() for i, r in side]
    found = {r["channel_id"]: r for r in lift_intervals(spark.createDataFrame(rows, SCHEMA), slice_rows=slice_rows).collect()}
    assert set(found) == {"few", "some", "many"}
    for c, r in found.items():
        before, after = sides[c, "Before"], sides[c, "After"]
        assert r["lift_percent"] == pytest.approx(100 * (_rate(after) / _rate(before) - 1))
        assert _within_allowed_error(_redraws(before, after), r["low_percent"], r["high_percent"]), c


def test_odd_channels(spark):
    rows = [("single", "Before", 1000, 3.3), ("single", "After", 700, 4.1),
            ("new", "After", 10, 2.0), ("unseen", "Before", None, 5.0), ("unseen", "After", 0, 5.0),
            ("zero", "Before", 100, 0.0), ("zero", "After", 100, 1.0),
            ("copies", "Before", 50, 2.0), ("copies", "Before", 50, 2.0), ("copies", "After", 50, 3.0),
            (None, "Before", 10, 1.0), (None, "After", 10, 2.0)]
    found = {r[0]: tuple(r)[1:] for r in lift_intervals(spark.createDataFrame(rows, SCHEMA), 200).collect()}
    assert found["single"][0] is not None and len(set(found["single"])) == 1
    assert found["new"] == found["unseen"] == found["zero"] == (None, None, None)
    assert found["copies"] == (50.0, 50.0, 50.0) and found[None] == (100.0, 100.0, 100.0)
    assert lift_intervals(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_videos_give_the_same_bounds_twice(spark, sf_tiny):
    once, twice = (sorted(map(tuple, lift_intervals(videos(spark, sf_tiny), 200).collect()), key=str) for _ in range(2))
    assert once == twice and any(r[2] is not None for r in once)
