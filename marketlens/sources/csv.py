"""CSV sources and their dialect.

Quoted fields may contain doubled quotes; embedded newlines need
``multi_line=True``, which stops a file from being split across tasks, so it
is off by default. A row with more fields than the header is unreadable input
and fails the read instead of being silently cut; a short row is padded with
NULLs. Column names are used as written, dots and spaces included; repeated
header names get their position appended (`a0`, `a1`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import DEFAULT_NULL_TOKENS, null_if_token
from marketlens.sources.tables import require_columns
from marketlens.sources.text_exports import FILE_ORDER, with_split_order

# Tokens of the ratings extract that mean "missing"; everything else is data.
SENTINEL_TOKENS = ("Not Available", "")

_BAD = "_bad_record"


class UnreadableInput(ValueError):
    """The file cannot be read as the expected CSV (for example a row with too many fields)."""


def _reader(spark: SparkSession, multi_line: bool, check_header: bool = True):
    # With check_header every file's header must match the column names; repeated header
    # names get positional suffixes, which no file header spells, so that check is skipped there.
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", multi_line).option("inferSchema", False)
            .option("mode", "PERMISSIVE").option("enforceSchema", not check_header))


def _header(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    return _reader(spark, multi_line).csv(path).columns


def read_text_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                  multi_line: bool = False, keep_order: bool = True) -> DataFrame:
    """Every column as text, cells equal to a token NULL, file order kept in hidden columns.

    Rows with more fields than the header raise ``UnreadableInput`` when the
    frame is evaluated.
    """
    cols = _header(spark, path, multi_line)
    raw_names = spark.read.option("header", False).option("multiLine", multi_line).csv(path).limit(1).first()
    repeated = raw_names is not None and len(set(raw_names)) < len(raw_names)
    schema = ", ".join(f"`{c}` string" for c in cols) + f", {_BAD} string"
    df = (_reader(spark, multi_line, check_header=not repeated).schema(schema)
          .option("columnNameOfCorruptRecord", _BAD)
          .option("nullValue", None).option("emptyValue", "").csv(path))
    if keep_order:
        df = with_split_order(df)
    # A corrupt record is only unreadable when it has too many fields: short rows are padded.
    unquoted = F.regexp_replace(F.col(_BAD), r'"(?:[^"]|"")*"', "")
    fields = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    too_long = F.col(_BAD).isNotNull() & (fields > len(cols))
    # A filter, so the check runs on every row even when no later step reads the raw record.
    # The message also names the row's first field: Spark refuses scans that would read only
    # the corrupt-record column (as a bare count would), and this keeps a data column in every scan.
    failure = F.raise_error(F.concat(
        F.lit("unreadable row with too many fields: "), F.substring(F.col(_BAD), 1, 200),
        F.lit(" (first field: "), F.coalesce(F.col(f"`{cols[0]}`"), F.lit("")), F.lit(")")))
    checked = df.filter(F.when(too_long, failure).isNull())
    out = [null_if_token(F.col(f"`{c}`"), null_tokens).alias(c) for c in cols]
    extra = [F.col(c) for c in FILE_ORDER if keep_order]
    return checked.select(*out, *extra)


def read_sentinel_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every column as text; only ``Not Available`` and empty cells are NULL (``NA`` stays data)."""
    return read_text_csv(spark, path, SENTINEL_TOKENS, multi_line)


def read_typed_csv(spark: SparkSession, path: str, types: Mapping[str, str], multi_line: bool = False,
                   null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Header CSV with the named columns cast to ``types``; other columns survive as text.

    Casting is by name, not position, and fails on a value that does not fit
    the type. Missing required columns are all named in one error.
    """
    df = read_text_csv(spark, path, null_tokens, multi_line, keep_order=False)
    require_columns(df, types.keys(), path)
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                       for c in df.columns])
