"""Data-quality audit of any all-text table, reduced to PASS, REVIEW or FAIL.

Checks: missing values per column, exact duplicate rows, repeated key
values, stray text in mostly numeric columns, and numeric range rules.
The counts of every per-column check come from one wide aggregate over the
table; duplicate rows and keys take one shuffle each; examples are reduced
to their first appearance per value before any shuffle. Only the verdict
row ever needs to reach the driver.

Input frames carry the hidden file-order columns of
``marketlens.sources.text_exports`` so that "first examples" follow the
file; they are never part of the audited columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.functions.text import is_blank_token, looks_numeric, plain_number, strip_unicode
from marketlens.operators.ranking import first_examples
from marketlens.sources.text_exports import FILE_ORDER, data_columns


@dataclass(frozen=True)
class Thresholds:
    """Verdict thresholds; comparisons are ``>=``."""

    missing_fail: float = 0.50
    missing_review: float = 0.05
    duplicate_fail: float = 0.10
    numeric_majority: float = 0.80
    range_fail: float = 0.10


DEFAULT = Thresholds()

# Range rules: column -> (minimum or None, maximum or None), bounds inclusive.
Rules = Mapping[str, tuple]


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _order(df: DataFrame) -> list[str]:
    return [c for c in FILE_ORDER if c in df.columns]


def _out_of_range(c: str, lo, hi) -> tuple[Column, Column]:
    """(is the cell a plain number outside [lo, hi], the cell's number)."""
    v = plain_number(_q(c))
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (v < F.lit(float(lo)))
    if hi is not None:
        cond = cond | (v > F.lit(float(hi)))
    return F.coalesce(cond, F.lit(False)), v


def column_profile(df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """One row holding every per-column count the checks need, from a single pass.

    ``_rows``; per column i: ``_m{i}`` missing cells, ``_c{i}`` considered
    cells (not NULL, not whitespace only), ``_n{i}`` considered numeric
    cells; per present rule column j: ``_b{j}`` cells out of range. Counts a
    check does not read are pruned by the optimizer, and checks built from
    the same profile share one scan.
    """
    cols = data_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        considered = _q(c).isNotNull() & (strip_unicode(_q(c)) != "")
        aggs += [F.count(F.when(is_blank_token(_q(c)), 1)).alias(f"_m{i}"),
                 F.count(F.when(considered, 1)).alias(f"_c{i}"),
                 F.count(F.when(considered & looks_numeric(_q(c)), 1)).alias(f"_n{i}")]
    for j, (c, (lo, hi)) in enumerate((rules or {}).items()):
        if c in df.columns:
            aggs.append(F.count(F.when(_out_of_range(c, lo, hi)[0], 1)).alias(f"_b{j}"))
    return df.agg(*aggs)


def null_rates(df: DataFrame, t: Thresholds = DEFAULT, profile: DataFrame | None = None) -> DataFrame:
    """Per column: share of missing cells and a serious / review / ok flag."""
    cols = data_columns(df)
    counts = column_profile(df) if profile is None else profile
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"), F.col(f"_m{i}").alias("m"))
        for i, c in enumerate(cols)])).alias("s"))
    rate = F.coalesce(safe_div("s.m", "_rows"), F.lit(0.0))
    flag = (F.when(rate >= t.missing_fail, "serious").when(rate >= t.missing_review, "review").otherwise("ok"))
    return long.select("s.column_name", F.col("s.column_position").cast("int").alias("column_position"),
                       rate.alias("missing_rate"), flag.alias("flag"))


def column_counts(df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """The counts of ``column_profile`` as a row per column; they add up over several deliveries of a table."""
    rules = rules or {}
    places = {c: j for j, c in enumerate(rules) if c in df.columns}
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_m{i}").alias("missing"),
                     F.col(f"_c{i}").alias("considered"), F.col(f"_n{i}").alias("numeric"),
                     (F.col(f"_b{places[c]}") if c in places else F.lit(None).cast("bigint")).alias("out_of_range"))
            for i, c in enumerate(data_columns(df))]
    return column_profile(df, rules).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def state_after_each(counts: DataFrame) -> DataFrame:
    """State of every column after each ``delivery``, over that one and all earlier ones.

    ``counts`` are the ``column_counts`` of the deliveries, so this reads a row per delivery
    and column, however large the deliveries are.
    """
    so_far = Window.partitionBy("column_name").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = counts.select("delivery", "column_name", *[F.sum(c).over(so_far).cast("bigint").alias(c)
                                                       for c in ("row_count", "missing", "considered", "numeric", "out_of_range")])
    return total.select("delivery", "column_name", "row_count", F.coalesce(safe_div("missing", "row_count"), F.lit(0.0)).alias("missing_rate"),
                        safe_div("numeric", "considered").alias("numeric_share"), "out_of_range")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Copies beyond the first of each distinct row, comparing all columns untrimmed, NULL equal to NULL."""
    cols = data_columns(df)
    groups = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    d = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                   F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return d.select("rows", "duplicate_rows",
                    F.coalesce(safe_div("duplicate_rows", "rows"), F.lit(0.0)).alias("duplicate_share"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring more than once, most frequent first."""
    if key not in df.columns:
        return df.sparkSession.createDataFrame([], "key_value string, occurrences bigint")
    g = (df.filter(_q(key).isNotNull()).groupBy(_q(key).alias("key_value"))
           .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))
    return g.orderBy(F.desc("occurrences"), "key_value")


def table_overview(df: DataFrame, key: str | None) -> DataFrame:
    """Rows, columns, duplicate rows and the key's state (unique, repeated or not found)."""
    n_cols = len(data_columns(df))
    dup = duplicate_rows(df).select(F.col("rows").alias("row_count"), "duplicate_rows")
    if key is None or key not in df.columns:
        keys = df.sparkSession.range(1).select(F.lit("not found").alias("key_status"),
                                               F.lit(None).cast("bigint").alias("repeated_key_values"))
    else:
        rep = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("repeated_key_values"))
        keys = rep.select(F.when(F.col("repeated_key_values") > 0, "repeated").otherwise("unique").alias("key_status"),
                          "repeated_key_values")
    return dup.crossJoin(keys).select("row_count", F.lit(n_cols).alias("column_count"), "duplicate_rows",
                                      "key_status", "repeated_key_values")


def _long_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column, cell) with the cell's file position."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("value")) for c in cols]))
    return df.select(*_order(df), cells.alias("cell")).select(*_order(df), "cell.column_name", "cell.value")


def type_problems(df: DataFrame, t: Thresholds = DEFAULT, k: int = 5) -> DataFrame:
    """Columns whose considered cells are mostly, but not all, numeric; with first stray examples.

    A considered cell is neither NULL nor whitespace only. Examples are the
    first ``k`` distinct stray cells in file order, as stored.
    """
    return _type_problems(df, t, k).drop("pos")


def _type_problems(df: DataFrame, t: Thresholds = DEFAULT, k: int = 5,
                   profile: DataFrame | None = None) -> DataFrame:
    cols = data_columns(df)
    counts = column_profile(df) if profile is None else profile
    shares = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), safe_div(f"_n{i}", f"_c{i}").alias("share"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    problems = shares.filter((F.col("share") >= t.numeric_majority) & (F.col("share") < 1.0))
    cells = _long_cells(df, cols)
    stray = cells.filter(F.col("value").isNotNull() & (strip_unicode("value") != "") & ~looks_numeric("value"))
    # Only columns that are reported need examples; the problem list is one row per column at most.
    stray = stray.join(F.broadcast(problems.select("column_name")), "column_name", "left_semi")
    ex = first_examples(stray, "column_name", "value", _order(df), k, "bad_examples")
    return (problems.join(ex, "column_name", "left")
                    .select("column_name", F.col("share").alias("numeric_share"),
                            F.coalesce("bad_examples", F.array().cast("array<string>")).alias("bad_examples"),
                            "pos"))


def range_problems(df: DataFrame, rules: Rules, k: int = 5) -> DataFrame:
    """Per rule: cells outside the inclusive bounds, first bad values, or the column's absence.

    Only plain numbers are judged: cells with ``$``, thousands separators or
    other text are ignored here (the type check reports them).
    """
    return _range_problems(df, rules, k).drop("rule_pos")


def _range_problems(df: DataFrame, rules: Rules, k: int = 5, profile: DataFrame | None = None) -> DataFrame:
    spark = df.sparkSession
    schema = ("column_name string, min_value double, max_value double, bad_count bigint, "
              "bad_examples array<double>, missing_column boolean, rule_pos int")
    present = [(j, c, lo, hi) for j, (c, (lo, hi)) in enumerate(rules.items()) if c in df.columns]
    absent = [(j, c, lo, hi) for j, (c, (lo, hi)) in enumerate(rules.items()) if c not in df.columns]
    parts = []
    if absent:
        parts.append(spark.createDataFrame(
            [(c, None if lo is None else float(lo), None if hi is None else float(hi), None, None, True, j)
             for j, c, lo, hi in absent], schema))
    if present:
        counts = column_profile(df, rules) if profile is None else profile

        def bound(x):
            return F.lit(None if x is None else float(x)).cast("double")

        per_rule = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), bound(lo).alias("min_value"), bound(hi).alias("max_value"),
                     F.col(f"_b{j}").cast("bigint").alias("bad_count"), F.lit(j).alias("rule_pos"))
            for j, c, lo, hi in present])).alias("r")).select("r.*").filter(F.col("bad_count") > 0)
        cells = df.select(*_order(df), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _out_of_range(c, lo, hi)[1].alias("value"),
                     _out_of_range(c, lo, hi)[0].alias("is_bad"))
            for j, c, lo, hi in present])).alias("cell")).select(*_order(df), "cell.*").filter("is_bad")
        ex = first_examples(cells, "column_name", "value", _order(df), k, "bad_examples")
        parts.append(per_rule.join(ex, "column_name", "left").select(
            "column_name", "min_value", "max_value", "bad_count", "bad_examples",
            F.lit(False).alias("missing_column"), F.col("rule_pos").cast("int").alias("rule_pos")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_ORDER = {"empty": 0, "missing": 1, "duplicate_rows": 2, "duplicate_keys": 3, "type": 4, "range": 5}


def findings(df: DataFrame, key: str | None = None, rules: Rules | None = None,
             t: Thresholds = DEFAULT) -> DataFrame:
    """One row per reason: position, severity, check, column, value, message.

    FAIL reasons come first, then REVIEW; within each, checks in a fixed
    order and columns in table order. An empty table has one reason only.
    """
    rules = rules or {}
    cols = data_columns(df)
    # One row, computed here once: every check below reads the same single pass over the
    # table, and a later audit of a corrected file starts from that file again.
    counts = column_profile(df, rules)
    profile = df.sparkSession.createDataFrame(counts.collect(), counts.schema)
    rows = profile.select(F.col("_rows").alias("rows"))
    schema_cols = ["severity", "check", "column", "value", "message", "_c", "_p"]

    def reason(frame, severity, check, column, value, message, colpos):
        return frame.select(severity.alias("severity"), F.lit(check).alias("check"), column.alias("column"),
                            value.cast("double").alias("value"), message.alias("message"),
                            F.lit(CHECK_ORDER[check]).alias("_c"), colpos.cast("int").alias("_p"))

    empty = reason(rows.filter(F.col("rows") == 0), F.lit("FAIL"), "empty", F.lit(None).cast("string"),
                   F.lit(0.0), F.lit("The table has no rows"), F.lit(0))

    nr = null_rates(df, t, profile).filter(F.col("missing_rate") >= t.missing_review)
    missing = reason(nr, F.when(F.col("missing_rate") >= t.missing_fail, "FAIL").otherwise("REVIEW"), "missing",
                     F.col("column_name"), F.col("missing_rate"),
                     F.format_string("%s of values are missing in column %s",
                                     F.concat(F.format_number(F.col("missing_rate") * 100, 1), F.lit("%")),
                                     F.col("column_name")),
                     F.col("column_position"))

    dr = duplicate_rows(df).filter(F.col("duplicate_rows") > 0)
    dups = reason(dr, F.when(F.col("duplicate_share") >= t.duplicate_fail, "FAIL").otherwise("REVIEW"),
                  "duplicate_rows", F.lit(None).cast("string"), F.col("duplicate_share"),
                  F.format_string("%d exact duplicate rows (%s of all rows)", F.col("duplicate_rows"),
                                  F.concat(F.format_number(F.col("duplicate_share") * 100, 1), F.lit("%"))),
                  F.lit(0))

    parts = [empty, missing, dups]
    if key is not None and key in df.columns:
        dk = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0)
        parts.append(reason(dk, F.lit("REVIEW"), "duplicate_keys", F.lit(key), F.col("n"),
                            F.format_string("%d values of key %s occur more than once", F.col("n"), F.lit(key)),
                            F.lit(cols.index(key) + 1)))

    tp = _type_problems(df, t, profile=profile)
    parts.append(reason(tp, F.lit("REVIEW"), "type", F.col("column_name"), F.col("numeric_share"),
                        F.format_string("Column %s is %s numeric but holds text such as %s", F.col("column_name"),
                                        F.concat(F.format_number(F.col("numeric_share") * 100, 1), F.lit("%")),
                                        F.array_join(F.col("bad_examples"), ", ")),
                        F.col("pos") + 1))

    if rules:
        rp = _range_problems(df, rules, profile=profile).crossJoin(F.broadcast(rows))
        share = safe_div("bad_count", "rows")
        sev = F.when(~F.col("missing_column") & (share >= t.range_fail), "FAIL").otherwise("REVIEW")
        position = {c: cols.index(c) + 1 if c in cols else len(cols) + 1 + i for i, c in enumerate(rules)}
        pos_expr = F.create_map(*[x for c, p in position.items() for x in (F.lit(c), F.lit(p))])[F.col("column_name")]
        msg = F.when(F.col("missing_column"), F.format_string("Range rule column %s is absent", F.col("column_name"))) \
               .otherwise(F.format_string("%d values in column %s are outside the allowed range",
                                          F.col("bad_count"), F.col("column_name")))
        parts.append(reason(rp, sev, "range", F.col("column_name"), share, msg, pos_expr))

    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    # When the table is empty, the empty reason is the only one.
    allr = allr.crossJoin(F.broadcast(rows)).filter((F.col("rows") > 0) | (F.col("check") == "empty")).drop("rows")
    # Reasons are few (bounded by the number of columns and rules), so one ordered window suffices.
    w = Window.orderBy(F.when(F.col("severity") == "FAIL", 0).otherwise(1), "_c", "_p", "column")
    return allr.select(F.row_number().over(w).cast("int").alias("position"),
                       "severity", "check", "column", "value", "message")


def verdict(found: DataFrame) -> DataFrame:
    """FAIL if any FAIL reason, else REVIEW if any reason, else PASS; with reason counts."""
    c = found.agg(F.count(F.when(F.col("severity") == "FAIL", 1)).alias("fail_reasons"),
                  F.count(F.when(F.col("severity") == "REVIEW", 1)).alias("review_reasons"))
    v = (F.when(F.col("fail_reasons") > 0, "FAIL").when(F.col("review_reasons") > 0, "REVIEW").otherwise("PASS"))
    return c.select(v.alias("verdict"), "fail_reasons", "review_reasons")


EXIT_CODES = {"PASS": 0, "REVIEW": 1, "UNREADABLE": 2, "FAIL": 3}


def gate(verdict_df: DataFrame) -> DataFrame:
    """Verdict with its exit status and whether the table may be loaded."""
    code = F.when(F.col("verdict") == "FAIL", 3).when(F.col("verdict") == "REVIEW", 1).otherwise(0)
    return verdict_df.select("verdict", code.cast("int").alias("exit_code"), "fail_reasons", "review_reasons",
                             (F.col("verdict") != "FAIL").alias("loaded"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each non-NULL value of ``column``, compared exactly, most frequent first."""
    return (df.filter(_q(column).isNotNull()).groupBy(_q(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences")).orderBy(F.desc("occurrences"), "value"))


# ---------------------------------------------------------------------------
# DuckDB statements for the audit of the two raw exports.

CONTACT_COLUMNS = ("customer_id", "name", "email", "phone", "city", "signup_date")
ORDER_COLUMNS = ("order_id", "customer_id", "price", "quantity", "discount_pct")
ORDER_RULES = {"price": (0.01, 10000.0), "quantity": (1.0, 100.0), "discount_pct": (0.0, 100.0)}

_TOKENS = ", ".join("'" + tok.replace("'", "''") + "'" for tok in __import__(
    "marketlens.functions.text", fromlist=["DEFAULT_NULL_TOKENS"]).DEFAULT_NULL_TOKENS)
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_LOOSE = (r"^[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"
          r"|^[+-]?(?i:inf|infinity|nan)$")
_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


_UNDECORATED = "translate(value, '$,%', '')"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text_sql(table: str, cols) -> str:
    sel = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in cols)
    return f"t AS (SELECT row_number() OVER () AS _pos, {sel} FROM {table})"


def _long_sql(cols) -> str:
    return "cells AS (" + " UNION ALL ".join(f"SELECT _pos, '{c}' AS column_name, {c} AS value FROM t" for c in cols) + ")"


def null_rates_sql(table: str, cols) -> str:
    miss = (lambda c: f"count(*) FILTER (WHERE {c} IS NULL OR lower({_strip_sql(c)}) IN "
                      f"('', 'na', 'n/a', 'null', 'none', 'nan', '-', '--'))")
    body = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS column_position, "
        f"coalesce(CAST({miss(c)} AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS missing_rate FROM t"
        for i, c in enumerate(cols))
    return (f"WITH {_text_sql(table, cols)}, r AS ({body})\n"
            "SELECT column_name, column_position, missing_rate, CASE WHEN missing_rate >= 0.5 THEN 'serious' "
            "WHEN missing_rate >= 0.05 THEN 'review' ELSE 'ok' END AS flag FROM r")


def duplicate_rows_sql(table: str, cols) -> str:
    return (f"WITH {_text_sql(table, cols)}, g AS (SELECT count(*) AS n FROM t GROUP BY {', '.join(cols)})\n"
            "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, "
            "coalesce(CAST(sum(n - 1) AS DOUBLE) / NULLIF(sum(n), 0), 0.0) AS duplicate_share FROM g")


def duplicate_keys_sql(table: str, cols, key: str) -> str:
    return (f"WITH {_text_sql(table, cols)}\nSELECT {key} AS key_value, count(*) AS occurrences FROM t "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


def table_overview_sql(table: str, cols, key: str) -> str:
    return (f"WITH {_text_sql(table, cols)},\n"
            f"g AS (SELECT count(*) AS n FROM t GROUP BY {', '.join(cols)}),\n"
            f"k AS (SELECT count(*) AS r FROM (SELECT {key} FROM t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))\n"
            f"SELECT CAST((SELECT count(*) FROM t) AS BIGINT) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
            f"CAST((SELECT coalesce(sum(n - 1), 0) FROM g) AS BIGINT) AS duplicate_rows, "
            f"CASE WHEN r > 0 THEN 'repeated' ELSE 'unique' END AS key_status, CAST(r AS BIGINT) AS repeated_key_values FROM k")


def _type_cte(table: str, cols) -> str:
    return (f"{_text_sql(table, cols)}, {_long_sql(cols)},\n"
            f"c2 AS (SELECT _pos, column_name, value, value IS NOT NULL AND {_strip_sql('value')} <> '' AS cons,\n"
            f"       coalesce(regexp_matches({_strip_sql(_UNDECORATED)}, "
            f"'{_LOOSE}'), FALSE) AS num FROM cells),\n"
            "s AS (SELECT column_name, CAST(count(*) FILTER (WHERE cons AND num) AS DOUBLE) / "
            "NULLIF(count(*) FILTER (WHERE cons), 0) AS share FROM c2 GROUP BY column_name),\n"
            "p AS (SELECT * FROM s WHERE share >= 0.8 AND share < 1),\n"
            "b AS (SELECT column_name, value, min(_pos) AS fp FROM c2 WHERE cons AND NOT num GROUP BY ALL),\n"
            "bx AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY fp) AS rn FROM b),\n"
            "e AS (SELECT column_name, list(value ORDER BY fp) AS ex FROM bx WHERE rn <= 5 GROUP BY column_name)")


def type_problems_sql(table: str, cols) -> str:
    return (f"WITH {_type_cte(table, cols)}\n"
            "SELECT p.column_name, p.share AS numeric_share, coalesce(e.ex, []) AS bad_examples "
            "FROM p LEFT JOIN e ON p.column_name = e.column_name")


def _num(x: str) -> str:
    s = _strip_sql(x)
    return f"(CASE WHEN regexp_matches({s}, '{_PLAIN}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _range_cte(table: str, cols, rules) -> str:
    return f"{_text_sql(table, cols)}, {_range_body(rules)}"


def _range_body(rules) -> str:
    conds = []
    for c, (lo, hi) in rules.items():
        parts = []
        if lo is not None:
            parts.append(f"{_num(c)} < {float(lo)!r}")
        if hi is not None:
            parts.append(f"{_num(c)} > {float(hi)!r}")
        conds.append(f"SELECT _pos, '{c}' AS column_name, CAST({float(lo)!r} AS DOUBLE) AS lo, "
                     f"CAST({float(hi)!r} AS DOUBLE) AS hi, {_num(c)} AS v, "
                     f"coalesce({' OR '.join(parts)}, FALSE) AS bad FROM t")
    return (f"rc AS ({' UNION ALL '.join(conds)}),\n"
            "rs AS (SELECT column_name, any_value(lo) AS lo, any_value(hi) AS hi, count(*) FILTER (WHERE bad) AS bad_count "
            "FROM rc GROUP BY column_name),\n"
            "rb AS (SELECT column_name, v, min(_pos) AS fp FROM rc WHERE bad GROUP BY ALL),\n"
            "rbx AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY fp) AS rn FROM rb),\n"
            "re AS (SELECT column_name, list(v ORDER BY fp) AS ex FROM rbx WHERE rn <= 5 GROUP BY column_name)")


def range_problems_sql(table: str, cols, rules) -> str:
    return (f"WITH {_range_cte(table, cols, rules)}\n"
            "SELECT rs.column_name, lo AS min_value, hi AS max_value, CAST(bad_count AS BIGINT) AS bad_count, "
            "re.ex AS bad_examples, FALSE AS missing_column FROM rs LEFT JOIN re ON rs.column_name = re.column_name "
            "WHERE bad_count > 0")


def verdict_sql(table: str, cols, key: str, rules) -> str:
    miss = (lambda c: f"CAST(count(*) FILTER (WHERE {c} IS NULL OR lower({_strip_sql(c)}) IN "
                      f"('', 'na', 'n/a', 'null', 'none', 'nan', '-', '--')) AS DOUBLE) / NULLIF(count(*), 0)")
    rates = ", ".join(f"{miss(c)} AS m_{c}" for c in cols)
    fail_missing = " + ".join(f"CAST(coalesce(m_{c} >= 0.5, FALSE) AS INTEGER)" for c in cols)
    review_missing = " + ".join(f"CAST(coalesce(m_{c} >= 0.05 AND m_{c} < 0.5, FALSE) AS INTEGER)" for c in cols)
    rng = f", {_range_body(rules)}" if rules else ""
    rng_fail = "(SELECT count(*) FROM rs WHERE bad_count > 0 AND CAST(bad_count AS DOUBLE) / (SELECT n FROM m) >= 0.1)" if rules else "0"
    rng_rev = "(SELECT count(*) FROM rs WHERE bad_count > 0 AND CAST(bad_count AS DOUBLE) / (SELECT n FROM m) < 0.1)" if rules else "0"
    return (f"WITH {_type_cte(table, cols)}{rng},\n"
            f"m AS (SELECT count(*) AS n, {rates} FROM t),\n"
            f"d AS (SELECT coalesce(CAST(sum(n - 1) AS DOUBLE) / NULLIF(sum(n), 0), 0.0) AS ds FROM "
            f"(SELECT count(*) AS n FROM t GROUP BY {', '.join(cols)})),\n"
            f"k AS (SELECT count(*) AS r FROM (SELECT {key} FROM t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)),\n"
            f"c AS (SELECT CASE WHEN n = 0 THEN 1 ELSE {fail_missing} + CAST(ds >= 0.1 AS INTEGER) + {rng_fail} END AS f,\n"
            f"             CASE WHEN n = 0 THEN 0 ELSE {review_missing} + CAST(ds > 0 AND ds < 0.1 AS INTEGER) "
            f"+ CAST(r > 0 AS INTEGER) + (SELECT count(*) FROM p) + {rng_rev} END AS rv FROM m, d, k)\n"
            "SELECT CASE WHEN f > 0 THEN 'FAIL' WHEN rv > 0 THEN 'REVIEW' ELSE 'PASS' END AS verdict, "
            "CAST(f AS BIGINT) AS fail_reasons, CAST(rv AS BIGINT) AS review_reasons FROM c")


def quality_gate_sql(table: str, cols, key: str) -> str:
    v = verdict_sql(table, cols, key, {})
    head, last = v.rsplit("\nSELECT ", 1)
    return (head + ",\nv AS (SELECT " + last + ")\n"
            "SELECT verdict, CAST(CASE verdict WHEN 'FAIL' THEN 3 WHEN 'REVIEW' THEN 1 ELSE 0 END AS INTEGER) AS exit_code, "
            "fail_reasons, review_reasons, verdict <> 'FAIL' AS loaded FROM v")


TEXT_NULL_TOKENS_SQL = f"WITH {_text_sql('contact_export', CONTACT_COLUMNS)}\nSELECT {', '.join(CONTACT_COLUMNS)} FROM t"
COLUMN_VALUE_COUNTS_SQL = (f"WITH {_text_sql('contact_export', CONTACT_COLUMNS)}\n"
                           "SELECT city AS value, count(*) AS occurrences FROM t WHERE city IS NOT NULL GROUP BY city")
AUDIT_NULL_RATES_SQL = null_rates_sql("contact_export", CONTACT_COLUMNS)
AUDIT_DUPLICATE_ROWS_SQL = duplicate_rows_sql("contact_export", CONTACT_COLUMNS)
AUDIT_DUPLICATE_KEYS_SQL = duplicate_keys_sql("contact_export", CONTACT_COLUMNS, "customer_id")
AUDIT_TABLE_OVERVIEW_SQL = table_overview_sql("contact_export", CONTACT_COLUMNS, "customer_id")
AUDIT_TYPE_PROBLEMS_SQL = type_problems_sql("order_export", ORDER_COLUMNS)
AUDIT_RANGE_PROBLEMS_SQL = range_problems_sql("order_export", ORDER_COLUMNS, ORDER_RULES)
AUDIT_VERDICT_SQL = verdict_sql("order_export", ORDER_COLUMNS, "order_id", ORDER_RULES)
QUALITY_GATE_SQL = quality_gate_sql("contact_export", CONTACT_COLUMNS, "customer_id")
