"""Facility analyses over the ``facility_extract`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.common import output_path
from marketlens.plans import facilities, facility_cube
from marketlens.sources.sinks import replace_table, table_exists, write_csv
from marketlens.sources.tables import read_table
from marketlens.sources.text_exports import with_file_order

# Slicers of the sliced dashboard cards.
DEFAULT_SLICERS = {"state": ["CA", "TX"], "hospital_type": ["Acute Care Hospitals"]}


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract: one row per facility with ratings and measure counts."""
    return facilities.clean_extract(with_file_order(read_table(spark, data_dir, "facility_extract")))


def hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.hospitals_table(clean(spark, data_dir))


def facility_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, store facilities, measures (Parquet and CSV) and row counts; return facilities."""
    return store_facilities(spark, data_dir, clean(spark, data_dir))


def store_facilities(spark: SparkSession, data_dir: str, cleaned: DataFrame) -> DataFrame:
    """Replace the stored facility tables by those of a cleaned extract; return the facilities.

    The cleaned frame is written once and both tables are read back from
    that copy, so the extract is scanned and de-duplicated only once.
    """
    stored = replace_table(cleaned, output_path(spark, data_dir, "facility_prep", "clean"))
    hosp = facilities.hospitals_table(stored)
    meas = facilities.measures_table(stored)
    write_csv(hosp, output_path(spark, data_dir, "facility_prep", "hospitals_csv"))
    write_csv(meas, output_path(spark, data_dir, "facility_prep", "measures_csv"))
    replace_table(meas, output_path(spark, data_dir, "facility_prep", "measures"))
    stored_hosp = replace_table(hosp, output_path(spark, data_dir, "facility_prep", "hospitals"))
    replace_table(facilities.prep_summary(stored_hosp), output_path(spark, data_dir, "facility_prep", "summary"))
    return stored_hosp


def hospital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.hospital_kpis(hospitals(spark, data_dir))


def hospital_kpis_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.hospital_kpis(hospitals(spark, data_dir), DEFAULT_SLICERS)


def avg_measure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.avg_measure_count(clean(spark, data_dir))


def rating_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.rating_by(hospitals(spark, data_dir), "state")


def rating_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.rating_by(hospitals(spark, data_dir), "hospital_type")


def count_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.count_by_ownership(hospitals(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.rating_distribution(hospitals(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.category_mix(hospitals(spark, data_dir))


def prep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.prep_summary(hospitals(spark, data_dir))


def facility_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.facility_state_scorecard(clean(spark, data_dir))


def user_measures_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility measure set per ownership kind, for facilities with emergency services."""
    from marketlens.plans import measures
    return measures.evaluate(hospitals(spark, data_dir), measures.facility_measures(),
                             by=["hospital_ownership"], filters={"emergency_services": ["Yes"]})


def type_ownership_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.type_ownership_mix(hospitals(spark, data_dir))


def measure_averages_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of measures per group, under the dashboard's slicers."""
    cleaned = clean(spark, data_dir)
    return facilities.measure_averages(facilities.hospitals_table(cleaned), facilities.measures_table(cleaned), DEFAULT_SLICERS)


def facility_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the figures that answer every choice of the dashboard's slicers."""
    return replace_table(facility_cube.facility_cube(clean(spark, data_dir)), output_path(spark, data_dir, "facility_cube"))


def update_facilities(spark: SparkSession, data_dir: str, release: DataFrame) -> DataFrame:
    """Replace the stored facility tables by a new ``release`` of the raw extract; return what changed.

    The changes are stored before the tables are replaced, in ``facility_prep/changes``.
    Without stored tables, every facility is new.
    """
    path = output_path(spark, data_dir, "facility_prep", "hospitals")
    cleaned = replace_table(facilities.clean_extract(release), output_path(spark, data_dir, "facility_prep", "release"))
    old = spark.read.parquet(path) if table_exists(spark, path) else cleaned.limit(0)
    changes = replace_table(facility_cube.release_changes(old, cleaned), output_path(spark, data_dir, "facility_prep", "changes"))
    store_facilities(spark, data_dir, cleaned)
    return changes
