"""Data-quality audit jobs over the raw ``contact_export`` and ``order_export`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.common import output_path
from marketlens.plans import orders as order_plans
from marketlens.plans import quality
from marketlens.sources.sinks import replace_table
from marketlens.sources.tables import read_table
from marketlens.sources.text_exports import data_columns, read_text_export

CONTACT_KEY = "customer_id"
ORDER_KEY = "order_id"
# Allowed ranges for the order export, bounds inclusive.
ORDER_RULES = {"price": (0.01, 10000.0), "quantity": (1.0, 100.0), "discount_pct": (0.0, 100.0)}


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_export(spark, data_dir, "contact_export")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_export(spark, data_dir, "order_export")


def text_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    df = contacts(spark, data_dir)
    return df.select(*data_columns(df))


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(contacts(spark, data_dir), "city")


def audit_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_overview(contacts(spark, data_dir), CONTACT_KEY)


def audit_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rates(contacts(spark, data_dir))


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(contacts(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(contacts(spark, data_dir), CONTACT_KEY)


def audit_type_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_problems(orders(spark, data_dir))


def audit_range_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_problems(orders(spark, data_dir), ORDER_RULES)


def audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.verdict(quality.findings(orders(spark, data_dir), ORDER_KEY, ORDER_RULES))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order export: store the findings and the verdict, return the findings."""
    found = replace_table(quality.findings(orders(spark, data_dir), ORDER_KEY, ORDER_RULES),
                          output_path(spark, data_dir, "audit", "order_export", "findings"))
    replace_table(quality.verdict(found), output_path(spark, data_dir, "audit", "order_export", "verdict"))
    return found


def gate_table(spark: SparkSession, df: DataFrame, key: str | None, rules, target: str) -> DataFrame:
    """Audit ``df``; load it to ``target`` unless the verdict is FAIL; return the gate row.

    Only the one-row verdict is brought to the driver, to decide whether to write.
    """
    found = quality.findings(df, key, rules)
    gate = quality.gate(quality.verdict(found))
    row = gate.first()
    if row["loaded"]:
        replace_table(df.select(*data_columns(df)), target)
    return spark.createDataFrame([row], gate.schema)


UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE", "is not a Parquet file",
              "too many fields")


def unreadable(spark: SparkSession, exc: Exception) -> DataFrame:
    """The gate row for input that can't be read; any other failure is raised again."""
    if not any(reason in str(exc) for reason in UNREADABLE):
        raise exc
    return spark.createDataFrame(
        [("UNREADABLE", quality.EXIT_CODES["UNREADABLE"], None, None, False)],
        "verdict string, exit_code int, fail_reasons bigint, review_reasons bigint, loaded boolean")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the contact export on its audit: load unless FAIL; exit status 2 when unreadable."""
    try:
        return gate_table(spark, contacts(spark, data_dir), CONTACT_KEY, None, output_path(spark, data_dir, "gate", "contact_export"))
    except Exception as exc:
        return unreadable(spark, exc)


def gate_path(spark: SparkSession, path: str, fmt: str, key: str | None, rules, target: str | None):
    """Audit the export at ``path`` (``csv`` or ``parquet``) and load it to ``target`` unless FAIL.

    Returns (gate row, findings); the findings are None and the exit status
    is 2 when the input cannot be read.
    """
    from marketlens.sources.csv import read_text_csv
    from marketlens.sources.text_exports import as_text, with_file_order
    try:
        df = read_text_csv(spark, path) if fmt == "csv" else as_text(with_file_order(spark.read.parquet(path)))
        found = quality.findings(df, key, rules)
        gate = quality.gate(quality.verdict(found))
        row = gate.first()
    except Exception as exc:
        return unreadable(spark, exc), None
    if row["loaded"] and target:
        replace_table(df.select(*data_columns(df)), target)
    return spark.createDataFrame([row], gate.schema), found


def gate_csv(spark: SparkSession, path: str, key: str | None, rules, target: str) -> DataFrame:
    """Audit a CSV export and load it unless FAIL; exit status 2 when the file cannot be read."""
    return gate_path(spark, path, "csv", key, rules, target)[0]


def contact_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """What joining the orders to the contacts would multiply or lose."""
    return order_plans.join_fanout(orders(spark, data_dir), contacts(spark, data_dir), CONTACT_KEY)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed orders, the rejected rows with their reasons, and the counts of both; return the orders."""
    out = output_path(spark, data_dir, "orders")
    checked = replace_table(order_plans.checked_orders(read_table(spark, data_dir, "order_export")), f"{out}/checked")
    kept = replace_table(order_plans.clean_orders(checked), f"{out}/clean")
    rejected = replace_table(order_plans.rejected_orders(checked), f"{out}/rejected")
    counts = (checked.agg(F.count(F.lit(1)).alias("rows_read"))
              .crossJoin(kept.agg(F.count(F.lit(1)).alias("kept"))).crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected"))))
    replace_table(counts.withColumn("copies_dropped", F.col("rows_read") - F.col("kept") - F.col("rejected")), f"{out}/counts")
    return kept


def audit_delivery(spark: SparkSession, store: str, delivery: int, df: DataFrame, rules=None) -> None:
    """Add the column counts of one delivery to ``store``; a delivery that is there already is replaced."""
    replace_table(quality.column_counts(df, rules), f"{store}/delivery={delivery}")


def growing_audit(spark: SparkSession, store: str) -> DataFrame:
    """State of every column after each delivery in ``store``."""
    counts = spark.read.parquet(store)
    return quality.state_after_each(counts.withColumn("delivery", F.col("delivery").cast("int")))
