"""Facility quality ratings: cleaning a raw public extract and the dashboard measures.

The raw extract is all text. Cleaning keeps one row per facility (the first
in file order), types the overall star rating, flags top-rated facilities
and splits the measure-group counts into their own table sharing
``facility_id``. Measures are aggregate expressions that stay valid under
any grouping or slicer, like the cards of a dashboard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.functions.text import strip_unicode, whole_number
from marketlens.operators.rows import keep_first, rename_columns, slice_by
from marketlens.plans.sqltext import div
from marketlens.sources.tables import require_columns
from marketlens.sources.text_exports import FILE_ORDER, with_file_order

# Raw cells that mean "missing", matched exactly before any stripping.
MISSING_TEXT = ("Not Available", "")

# Raw column -> clean column, for the facilities table.
FACILITY_COLUMNS = {
    "facility_id": "facility_id",
    "facility_name": "facility_name",
    "address": "address",
    "city_town": "city",
    "state": "state",
    "zip_code": "zip_code",
    "county_parish": "county",
    "telephone_number": "telephone",
    "hospital_type": "hospital_type",
    "hospital_ownership": "hospital_ownership",
    "emergency_services": "emergency_services",
    "birthing_friendly": "birthing_friendly",
}

# Raw measure-group count column -> clean column, for the measures table.
MEASURE_COLUMNS = {
    "mort_group_measure_count": "mortality_measure_count",
    "safety_group_measure_count": "safety_measure_count",
    "readm_group_measure_count": "readmission_measure_count",
    "pt_exp_group_measure_count": "patient_exp_measure_count",
    "te_group_measure_count": "timely_effective_measure_count",
}

RATING_COLUMN = "hospital_overall_rating"
KEPT_RAW_COLUMNS = (*FACILITY_COLUMNS, RATING_COLUMN, *MEASURE_COLUMNS)


def _missing_to_null(c: str) -> Column:
    col = F.col(c)
    return F.when(~col.isin(*MISSING_TEXT), col)


def rating_value(c: Column) -> Column:
    """A star rating: a whole number from 1 to 5 ('4.0' is 4), else NULL."""
    n = whole_number(c)
    return F.when(n.between(1, 5), n)


def clean_extract(raw: DataFrame) -> DataFrame:
    """One typed row per facility, with the measure counts still attached.

    ``raw`` must carry the file-order columns (see ``with_file_order``); the
    first row of each facility_id in that order is kept.
    """
    require_columns(raw, KEPT_RAW_COLUMNS, "facility extract")
    if FILE_ORDER[0] not in raw.columns:
        raw = with_file_order(raw)
    named = rename_columns(raw, {**FACILITY_COLUMNS, RATING_COLUMN: "overall_rating", **MEASURE_COLUMNS, **{c: c for c in FILE_ORDER}})
    texts = [strip_unicode(_missing_to_null(c)).alias(c) for c in FACILITY_COLUMNS.values()]
    rating = rating_value(_missing_to_null("overall_rating")).alias("overall_rating")
    counts = [whole_number(_missing_to_null(c)).alias(c) for c in MEASURE_COLUMNS.values()]
    typed = named.select(*texts, rating, *counts, *FILE_ORDER).filter(F.col("facility_id").isNotNull())
    typed = typed.withColumn("is_top_rated", F.coalesce(F.col("overall_rating").isin(4, 5), F.lit(False)))
    return keep_first(typed, ["facility_id"], list(FILE_ORDER)).drop(*FILE_ORDER)


def hospitals_table(clean: DataFrame) -> DataFrame:
    return clean.select(*FACILITY_COLUMNS.values(), "overall_rating", "is_top_rated")


def measures_table(clean: DataFrame) -> DataFrame:
    return clean.select("facility_id", *MEASURE_COLUMNS.values())


# --- measures ---------------------------------------------------------------

def hospital_count() -> Column:
    return F.count(F.lit(1))


def rated_count() -> Column:
    return F.count("overall_rating")


def top_rated_count() -> Column:
    return F.count(F.when(F.col("overall_rating") >= 4, 1))


def avg_star_rating() -> Column:
    """Mean of the non-NULL ratings; an unrated facility is never read as 0."""
    return safe_div(F.sum("overall_rating"), F.count("overall_rating"))


def share_rated_4_5() -> Column:
    return safe_div(top_rated_count(), rated_count())


def hospital_kpis(h: DataFrame, selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The four headline cards, optionally under slicers (OR within, AND across)."""
    return slice_by(h, selections).agg(
        hospital_count().alias("hospital_count"),
        avg_star_rating().alias("avg_star_rating"),
        rated_count().alias("rated_hospital_count"),
        share_rated_4_5().alias("share_rated_4_5"),
    )


def avg_measure_count(clean: DataFrame) -> DataFrame:
    """Mean of each measure-group count over the facilities that report it."""
    names = {"mortality_measure_count": "avg_mortality", "safety_measure_count": "avg_safety",
             "readmission_measure_count": "avg_readmission", "patient_exp_measure_count": "avg_patient_exp",
             "timely_effective_measure_count": "avg_timely_effective"}
    return clean.agg(*[safe_div(F.sum(c), F.count(c)).alias(out) for c, out in names.items()])


def rating_by(h: DataFrame, column: str, top_n: int | None = None) -> DataFrame:
    """Average rating and rated facilities per value of ``column`` (NULL is a group).

    With ``top_n``, only the best ``top_n`` groups by average rating are kept
    (ties broken by the group value), with their position.
    """
    g = h.groupBy(column).agg(avg_star_rating().alias("avg_star_rating"),
                              rated_count().alias("rated_hospitals"))
    if top_n is None:
        return g
    from marketlens.operators.ranking import top_k
    order = [F.col("avg_star_rating").desc_nulls_last(), F.col(column).asc_nulls_last()]
    return top_k(g, order, top_n)


def measure_averages(hospitals: DataFrame, measures: DataFrame,
                     selections: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Mean of each measure-group count over the facilities selected on the facilities table.

    The two tables share ``facility_id`` one to one, so slicers applied to the
    facilities restrict the measures through an inner join on that key.
    """
    keys = slice_by(hospitals, selections).select("facility_id")
    m = measures.join(keys, "facility_id", "inner")
    names = {"mortality_measure_count": "avg_mortality", "safety_measure_count": "avg_safety",
             "readmission_measure_count": "avg_readmission", "patient_exp_measure_count": "avg_patient_exp",
             "timely_effective_measure_count": "avg_timely_effective"}
    return m.agg(*[safe_div(F.sum(c), F.count(c)).alias(out) for c, out in names.items()])


def count_by_ownership(h: DataFrame) -> DataFrame:
    return h.groupBy("hospital_ownership").agg(hospital_count().alias("hospital_count"))


def rating_distribution(h: DataFrame) -> DataFrame:
    """Facilities per star band and unrated, as shares of all and of rated facilities.

    Totals are summed from the bands themselves (at most six rows), so the
    facilities are read once.
    """
    from pyspark.sql import Window
    band = F.coalesce(F.col("overall_rating").cast("string"), F.lit("unrated")).alias("rating_band")
    g = h.groupBy(band).agg(hospital_count().alias("hospitals"))
    everything = Window.partitionBy()
    all_rows = F.sum("hospitals").over(everything)
    rated = F.sum(F.when(F.col("rating_band") != "unrated", F.col("hospitals"))).over(everything)
    return g.select("rating_band", "hospitals", safe_div(F.col("hospitals"), all_rows).alias("share_of_all"),
                    F.when(F.col("rating_band") != "unrated", safe_div(F.col("hospitals"), rated))
                     .alias("share_of_rated"))


CATEGORY_ATTRIBUTES = ("hospital_ownership", "hospital_type", "emergency_services")


def category_mix(h: DataFrame, attributes: Sequence[str] = CATEGORY_ATTRIBUTES) -> DataFrame:
    """Share of facilities holding each value of each attribute.

    The total per attribute is summed from that attribute's value counts, a
    window over the small grouped result, so the facilities are read once.
    """
    from pyspark.sql import Window
    long = h.select(F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                        for a in attributes])).alias("kv")).select("kv.*")
    g = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("hospitals"))
    total = F.sum("hospitals").over(Window.partitionBy("attribute"))
    return g.select("attribute", "value", "hospitals", safe_div(F.col("hospitals"), total).alias("share"))


def type_ownership_mix(h: DataFrame) -> DataFrame:
    """Facilities per (hospital type, ownership), with the share of the type and the average rating.

    The type total is summed from the grouped rows with a window partitioned
    by type, so the facilities are read once.
    """
    from pyspark.sql import Window
    g = h.groupBy("hospital_type", "hospital_ownership").agg(
        hospital_count().alias("hospitals"), avg_star_rating().alias("avg_star_rating"))
    total = F.sum("hospitals").over(Window.partitionBy("hospital_type"))
    return g.select("hospital_type", "hospital_ownership", "hospitals",
                    safe_div(F.col("hospitals"), total).alias("share_of_type"), "avg_star_rating")


def prep_summary(h: DataFrame) -> DataFrame:
    return h.agg(hospital_count().alias("rows"), rated_count().alias("rated_rows"),
                 top_rated_count().alias("top_rated_rows"))


def facility_state_scorecard(clean: DataFrame) -> DataFrame:
    """Per state: facilities, rated, average rating, top-rated share and mean safety-measure count."""
    return clean.groupBy("state").agg(
        hospital_count().alias("hospitals"),
        rated_count().alias("rated"),
        avg_star_rating().alias("avg_star_rating"),
        share_rated_4_5().alias("share_rated_4_5"),
        safe_div(F.sum("safety_measure_count"), F.count("safety_measure_count")).alias("avg_safety_measure_count"),
        top_rated_count().alias("top_rated"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements over ``facility_extract``.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nullify(c: str) -> str:
    return f"CASE WHEN {c} IN ('Not Available', '') THEN NULL ELSE {c} END"


def _whole(x: str) -> str:
    s = _strip(x)
    num = f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END"
    return f"(CASE WHEN ({num}) = floor({num}) THEN TRY_CAST({num} AS BIGINT) END)"


_SELECT = ",\n       ".join(
    [f"{_strip(_nullify(src))} AS {dst}" for src, dst in FACILITY_COLUMNS.items()]
    + [f"{_whole(_nullify(src))} AS {dst}" for src, dst in MEASURE_COLUMNS.items()]
)

#: Common tables that end in ``h``, the cleaned facilities.
CLEANED_FACILITIES_SQL = f"""raw AS (SELECT *, row_number() OVER () AS _pos FROM facility_extract),
typed AS (SELECT {_SELECT},
       {_whole(_nullify(RATING_COLUMN))} AS _r, _pos FROM raw),
h AS (SELECT * EXCLUDE (_r, _pos), CASE WHEN _r BETWEEN 1 AND 5 THEN _r END AS overall_rating,
             coalesce(_r BETWEEN 1 AND 5 AND _r >= 4, FALSE) AS is_top_rated
      FROM typed WHERE facility_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY _pos) = 1)"""

_AVG = div("sum(overall_rating)", "count(overall_rating)")
_SHARE = div("count(*) FILTER (WHERE overall_rating >= 4)", "count(overall_rating)")

FACILITY_PREP_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT {', '.join(FACILITY_COLUMNS.values())}, overall_rating, is_top_rated FROM h"""

HOSPITAL_KPIS_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT count(*) AS hospital_count, {_AVG} AS avg_star_rating, count(overall_rating) AS rated_hospital_count,
       {_SHARE} AS share_rated_4_5 FROM h"""

HOSPITAL_KPIS_SLICED_SQL = HOSPITAL_KPIS_SQL + " WHERE state IN ('CA', 'TX') AND hospital_type IN ('Acute Care Hospitals')"

AVG_MEASURE_COUNT_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT {div('sum(mortality_measure_count)', 'count(mortality_measure_count)')} AS avg_mortality,
       {div('sum(safety_measure_count)', 'count(safety_measure_count)')} AS avg_safety,
       {div('sum(readmission_measure_count)', 'count(readmission_measure_count)')} AS avg_readmission,
       {div('sum(patient_exp_measure_count)', 'count(patient_exp_measure_count)')} AS avg_patient_exp,
       {div('sum(timely_effective_measure_count)', 'count(timely_effective_measure_count)')} AS avg_timely_effective
FROM h"""

RATING_BY_STATE_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT state, {_AVG} AS avg_star_rating, count(overall_rating) AS rated_hospitals FROM h GROUP BY state"""

RATING_BY_TYPE_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT hospital_type, {_AVG} AS avg_star_rating, count(overall_rating) AS rated_hospitals FROM h GROUP BY hospital_type"""

COUNT_BY_OWNERSHIP_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT hospital_ownership, count(*) AS hospital_count FROM h GROUP BY hospital_ownership"""

RATING_DISTRIBUTION_SQL = f"""WITH {CLEANED_FACILITIES_SQL},
g AS (SELECT coalesce(CAST(overall_rating AS VARCHAR), 'unrated') AS rating_band, count(*) AS hospitals FROM h GROUP BY 1),
t AS (SELECT count(*) AS a, count(overall_rating) AS r FROM h)
SELECT rating_band, hospitals, {div('hospitals', 'a')} AS share_of_all,
       CASE WHEN rating_band <> 'unrated' THEN {div('hospitals', 'r')} END AS share_of_rated FROM g, t"""

CATEGORY_MIX_SQL = f"""WITH {CLEANED_FACILITIES_SQL},
l AS (SELECT 'hospital_ownership' AS attribute, hospital_ownership AS value FROM h
      UNION ALL SELECT 'hospital_type', hospital_type FROM h
      UNION ALL SELECT 'emergency_services', emergency_services FROM h),
g AS (SELECT attribute, value, count(*) AS hospitals FROM l GROUP BY ALL),
t AS (SELECT count(*) AS a FROM h)
SELECT attribute, value, hospitals, {div('hospitals', 'a')} AS share FROM g, t"""

PREP_SUMMARY_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT count(*) AS rows, count(overall_rating) AS rated_rows, count(*) FILTER (WHERE overall_rating >= 4) AS top_rated_rows
FROM h"""

FACILITY_STATE_SCORECARD_SQL = f"""WITH {CLEANED_FACILITIES_SQL}
SELECT state, count(*) AS hospitals, count(overall_rating) AS rated, {_AVG} AS avg_star_rating,
       {_SHARE} AS share_rated_4_5,
       {div('sum(safety_measure_count)', 'count(safety_measure_count)')} AS avg_safety_measure_count,
       count(*) FILTER (WHERE overall_rating >= 4) AS top_rated
FROM h GROUP BY state"""

TYPE_OWNERSHIP_MIX_SQL = f"""WITH {CLEANED_FACILITIES_SQL},
g AS (SELECT hospital_type, hospital_ownership, count(*) AS hospitals, {_AVG} AS avg_star_rating FROM h GROUP BY ALL)
SELECT hospital_type, hospital_ownership, hospitals,
       {div('hospitals', 'sum(hospitals) OVER (PARTITION BY hospital_type)')} AS share_of_type, avg_star_rating FROM g"""

MEASURE_AVERAGES_SLICED_SQL = AVG_MEASURE_COUNT_SQL + " WHERE state IN ('CA', 'TX') AND hospital_type IN ('Acute Care Hospitals')"
