"""Facility figures for every choice of state, hospital type and ownership, stored once.

The cube holds sums and counts only, which add up, so any selection of a dashboard is
answered from a few of its rows instead of the facilities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.plans.facilities import CLEANED_FACILITIES_SQL, MEASURE_COLUMNS

SLICERS = ("state", "hospital_type", "hospital_ownership")
GROUPS = {column.removesuffix("_measure_count"): column for column in MEASURE_COLUMNS.values()}
FIGURES = ["hospitals", "rated", "stars", "top_rated", *[f"{g}_{figure}" for g in GROUPS for figure in ("facilities", "measures")]]


def facility_cube(clean: DataFrame) -> DataFrame:
    """Figures per grouping (``held`` names its columns) and combination of their values; NULL is a value too."""
    measures = [f for g, column in GROUPS.items() for f in (F.count(column).alias(f"{g}_facilities"), F.sum(column).alias(f"{g}_measures"))]
    base = clean.groupBy(*SLICERS).agg(
        F.count(F.lit(1)).alias("hospitals"), F.count("overall_rating").alias("rated"), F.sum("overall_rating").alias("stars"),
        F.count(F.when(F.col("overall_rating") >= 4, 1)).alias("top_rated"), *measures)
    sums = [F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in FIGURES]
    held = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICERS]).alias("held")
    cube = base.cube(*SLICERS).agg(held, *sums).where("held != ''")
    # The total stands even without any facility.
    total = base.agg(F.lit("").alias("held"), *[F.lit(None).cast("string").alias(c) for c in SLICERS], *sums)
    return cube.unionByName(total).select("held", *SLICERS, *FIGURES)


def selected(cube: DataFrame, selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The rows of the cube that make up a selection: values of one slicer are alternatives, slicers narrow each other."""
    chosen = {c: values for c, values in (selections or {}).items() if values}
    rows = cube.where(F.col("held") == ",".join(c for c in SLICERS if c in chosen))
    for column, values in chosen.items():
        rows = rows.where(F.col(column).isin(*values))
    return rows


def headline_cards(cube: DataFrame, selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Facilities, average stars, rated facilities and share rated 4 or 5 of a selection."""
    total = selected(cube, selections).agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in FIGURES[:4]])
    return total.select(F.col("hospitals").alias("hospital_count"), safe_div("stars", "rated").alias("avg_star_rating"),
                        F.col("rated").alias("rated_hospital_count"), safe_div("top_rated", "rated").alias("share_rated_4_5"))


def measure_averages(cube: DataFrame, selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Mean number of measures per group over the facilities of a selection that report it."""
    return selected(cube, selections).agg(*[safe_div(F.sum(f"{g}_measures"), F.sum(f"{g}_facilities")).alias(f"avg_{g}") for g in GROUPS])


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facilities that a release adds, closes or rates differently, with both ratings."""
    side = lambda df, name: df.select("facility_id", F.col("overall_rating").cast("bigint").alias(f"{name}_rating"), F.lit(True).alias(name))
    both = side(old, "old").join(side(new, "new"), "facility_id", "full")
    before, after = F.col("old_rating"), F.col("new_rating")
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "closed").when(before.eqNullSafe(after), None)
               .when(before.isNull(), "rated").when(after.isNull(), "unrated").when(after > before, "up").otherwise("down"))
    return both.select("facility_id", change.alias("change"), "old_rating", "new_rating").where("change IS NOT NULL")


_MEASURES_SQL = ", ".join(f"COUNT({c}) AS {g}_facilities, CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {g}_measures" for g, c in GROUPS.items())

FACILITY_CUBE_SQL = f"""
WITH {CLEANED_FACILITIES_SQL}
SELECT concat_ws(',', IF(GROUPING(state) = 0, 'state', NULL), IF(GROUPING(hospital_type) = 0, 'hospital_type', NULL),
                 IF(GROUPING(hospital_ownership) = 0, 'hospital_ownership', NULL)) AS held,
       state, hospital_type, hospital_ownership, COUNT(*) AS hospitals, COUNT(overall_rating) AS rated,
       CAST(COALESCE(SUM(overall_rating), 0) AS BIGINT) AS stars, COUNT(*) FILTER (overall_rating >= 4) AS top_rated, {_MEASURES_SQL}
FROM h GROUP BY CUBE (state, hospital_type, hospital_ownership)
"""
