"""Date parsing and calendar bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publish-date spellings found in channel exports.
VIDEO_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MMM dd, yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_multi_format_date(c: Column | str, formats: Sequence[str] = VIDEO_DATE_FORMATS,
                            strict: bool = True, label: str = "date") -> Column:
    """Calendar date of text in any of ``formats``; the time of day is dropped.

    With ``strict``, non-NULL text that matches none of the formats fails the
    job with an error naming the bad value, instead of silently becoming NULL.
    """
    text = _col(c)
    parsed = F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats])
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text)).cast("date"),
    ).otherwise(parsed)


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` of a date; NULL for a NULL date."""
    return F.date_format(_col(d), "yyyy-MM")
