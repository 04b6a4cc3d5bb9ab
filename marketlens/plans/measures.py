"""User-defined named measures, evaluated under any grouping and filters.

A measure is either an aggregate ``Column`` (evaluated per group) or a
function of other measures, written against a mapping from measure name to
its value. All aggregates run in one ``groupBy().agg()`` pass; the derived
measures are then plain expressions over that small result, evaluated in
dependency order. Cycles and unknown names are rejected before any job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.operators.rows import slice_by

Measure = Column | Callable[[Mapping[str, Column]], Column]


class _Recorder(dict):
    """Mapping that records which measure names a derived measure reads."""

    def __init__(self, known):
        super().__init__()
        self.known = known
        self.used: list[str] = []

    def __getitem__(self, name):
        if name not in self.known:
            raise KeyError(f"unknown measure: {name}")
        self.used.append(name)
        return F.col(f"`{name}`")


def dependency_order(measures: Mapping[str, Measure]) -> list[str]:
    """Derived measure names sorted so that each comes after the measures it reads."""
    derived = {n: m for n, m in measures.items() if callable(m) and not isinstance(m, Column)}
    deps = {}
    for name, fn in derived.items():
        rec = _Recorder(measures)
        fn(rec)
        deps[name] = [d for d in rec.used if d in derived]
    order, state = [], {}

    def visit(n, path):
        if state.get(n) == "done":
            return
        if state.get(n) == "busy":
            raise ValueError(f"measures refer to each other in a cycle: {' -> '.join(path + [n])}")
        state[n] = "busy"
        for d in deps[n]:
            visit(d, path + [n])
        state[n] = "done"
        order.append(n)

    for n in derived:
        visit(n, [])
    return order


def evaluate(df: DataFrame, measures: Mapping[str, Measure], by: Sequence[str] = (),
             filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """One row per group of ``by`` (one row overall when empty) with every measure."""
    order = dependency_order(measures)
    base = [m.alias(n) for n, m in measures.items() if isinstance(m, Column)]
    rows = slice_by(df, filters)
    agg = rows.groupBy(*by).agg(*base) if by else rows.agg(*base)
    names = {n: F.col(f"`{n}`") for n in measures}
    for n in order:
        agg = agg.withColumn(n, measures[n](names))
    return agg.select(*by, *measures.keys())


def facility_measures() -> dict[str, Measure]:
    """Dashboard measures of the facility model; later ones refer to earlier ones by name."""
    return {
        "hospital_count": F.count(F.lit(1)),
        "rated_hospital_count": F.count("overall_rating"),
        "top_rated_count": F.count(F.when(F.col("overall_rating") >= 4, 1)),
        "rating_sum": F.sum("overall_rating"),
        "avg_star_rating": lambda m: safe_div(m["rating_sum"], m["rated_hospital_count"]),
        "share_rated_4_5": lambda m: safe_div(m["top_rated_count"], m["rated_hospital_count"]),
        "rated_coverage": lambda m: safe_div(m["rated_hospital_count"], m["hospital_count"]),
        "top_rated_share_of_all": lambda m: m["share_rated_4_5"] * m["rated_coverage"],
    }
