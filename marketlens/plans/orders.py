"""The raw order export: is it safe to join, and which rows can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import DEFAULT_NULL_TOKENS, null_if_token, plain_number, whole_number

COLUMNS = ("order_id", "customer_id", "price", "quantity", "discount_pct")
# Trusted ranges, bounds inclusive.
RANGES = {"price": (0.01, 10000), "quantity": (1, 100), "discount_pct": (0, 100)}


def join_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """What a join of ``left`` to ``right`` on ``key`` would multiply or lose.

    Both sides are counted per id first, so no pair of rows is formed.
    """
    orders = left.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    contacts = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    n, m = F.col("n"), F.coalesce("m", F.lit(0))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    return (orders.join(contacts, key, "left")
                  .agg(total(n).alias("order_rows"), total(F.when(m > 0, n)).alias("matched_rows"),
                       total(F.when(m == 0, n)).alias("unmatched_rows"), total(n * m).alias("joined_rows"),
                       F.count(F.when(m > 1, 1)).alias("repeated_ids"))
                  .withColumn("extra_rows", F.col("joined_rows") - F.col("matched_rows")))


def checked_orders(raw: DataFrame) -> DataFrame:
    """Rows as received in ``received``, their typed columns, and ``reasons`` against each (empty: none)."""
    cell = {c: null_if_token(F.col(c), DEFAULT_NULL_TOKENS) for c in COLUMNS}
    typed = {c: (whole_number if c == "quantity" else plain_number)(F.translate(cell[c], "$,%", "")) for c in RANGES}
    reasons = [F.when(cell["order_id"].isNull(), "order_id is missing")]
    for c, (low, high) in RANGES.items():
        reasons += [F.when(cell[c].isNotNull() & typed[c].isNull(), f"{c} is unreadable"),
                    F.when(~typed[c].between(low, high), f"{c} is outside {low} to {high}")]
    return raw.select(F.struct(*COLUMNS).alias("received"), cell["order_id"].alias("order_id"), cell["customer_id"].alias("customer_id"),
                      *[typed[c].alias(c) for c in RANGES], F.array_compact(F.array(*reasons)).alias("reasons"))


def _variants(checked: DataFrame) -> DataFrame:
    """Trusted orders, copies counted once in ``copies``, with ``variants``: different rows under the id."""
    rows = checked.where("size(reasons) = 0").groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("variants"), F.first(F.struct(*COLUMNS[1:], "copies")).alias("row"))


def clean_orders(checked: DataFrame) -> DataFrame:
    """One typed row per order id whose trusted rows all agree."""
    return _variants(checked).where("variants = 1").select("order_id", *[f"row.{c}" for c in COLUMNS[1:]])


def rejected_orders(checked: DataFrame) -> DataFrame:
    """Rejected rows as received, with all their ``reasons``."""
    torn = _variants(checked).where("variants > 1").select("order_id", F.lit("different rows share the order_id").alias("torn"))
    return (checked.join(torn, "order_id", "left")
                   .withColumn("reasons", F.when((F.size("reasons") == 0) & F.col("torn").isNotNull(), F.array("torn")).otherwise(F.col("reasons")))
                   .where("size(reasons) > 0").select("received.*", "reasons"))


def _tokens() -> str:
    return ", ".join(f"'{t}'" for t in DEFAULT_NULL_TOKENS)


JOIN_FANOUT_SQL = f"""
WITH o AS (SELECT CASE WHEN customer_id NOT IN ({_tokens()}) THEN customer_id END AS id FROM order_export),
c AS (SELECT customer_id AS id, COUNT(*) AS m FROM contact_export WHERE customer_id NOT IN ({_tokens()}) GROUP BY 1),
j AS (SELECT o.id, COALESCE(m, 0) AS m FROM o LEFT JOIN c USING (id))
SELECT COUNT(*) AS order_rows, COUNT(*) FILTER (m > 0) AS matched_rows, COUNT(*) FILTER (m = 0) AS unmatched_rows,
       CAST(COALESCE(SUM(m), 0) AS BIGINT) AS joined_rows, COUNT(DISTINCT id) FILTER (m > 1) AS repeated_ids,
       CAST(COALESCE(SUM(m), 0) AS BIGINT) - COUNT(*) FILTER (m > 0) AS extra_rows
FROM j
"""

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(column: str) -> str:
    return f"trim(translate({column}, '$,%', ''))"


CLEAN_ORDERS_SQL = f"""
WITH t AS (SELECT {', '.join(f"CASE WHEN {c} NOT IN ({_tokens()}) THEN {c} END AS {c}" for c in COLUMNS)} FROM order_export),
n AS (SELECT order_id, customer_id, {', '.join(f"{c} AS {c}_text, CASE WHEN regexp_matches({_number(c)}, '{_NUMBER}') THEN TRY_CAST({_number(c)} AS DOUBLE) END AS {c}" for c in RANGES)} FROM t),
g AS (SELECT DISTINCT order_id, customer_id, price, CAST(quantity AS BIGINT) AS quantity, discount_pct FROM n
      WHERE order_id IS NOT NULL AND COALESCE(quantity = floor(quantity), TRUE)
        AND {' AND '.join(f"({c}_text IS NULL OR COALESCE({c} BETWEEN {lo} AND {hi}, FALSE))" for c, (lo, hi) in RANGES.items())})
SELECT * FROM g QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
"""
