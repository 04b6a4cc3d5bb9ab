"""Division, rounding and order-independent sums and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are summed as decimals with this many places, so a sum does not
# depend on the order in which partitions are combined. Each value must lie
# within +-10^12 (decimal(18,6)); the helpers are meant for rates and
# percentages, and a larger value fails the job rather than rounding silently.
EXACT_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` places.

    Spark's ``round`` works on the decimal expansion of the double, so 1.005
    and similar ties can land differently from other engines. Scaling,
    adding one half and flooring the absolute value gives the same answer
    everywhere for the same double.
    """
    v = _col(x).cast("double")
    scale = float(10 ** digits)
    magnitude = F.floor(F.abs(v) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(v < 0, -magnitude).otherwise(magnitude)


def exact_sum(x: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Sum of a double column as a decimal, independent of summation order."""
    return F.sum(_col(x).cast(f"decimal(18,{scale})"))


def exact_mean(x: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Mean of the non-NULL values, summed exactly; NULL when there are none."""
    c = _col(x)
    return safe_div(exact_sum(c, scale), F.count(c))


def weighted_mean(value: Column | str, weight: Column | str, scale: int = EXACT_SCALE) -> Column:
    """sum(weight * value) / sum(weight) over rows with a weight.

    Each value is first rounded to ``scale`` decimal places, so that the sum does not depend
    on the order of the rows. A NULL value still adds its weight to the denominator; the
    result is NULL when the total weight is 0 or there are no weighted rows.
    """
    w = _col(weight)
    v = _col(value).cast(f"decimal(18,{scale})")
    numerator = F.sum(F.when(w.isNotNull(), F.coalesce(w * v, F.lit(0))))
    return safe_div(numerator, F.sum(w))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """sum(numerator) / sum(denominator); never a mean of row ratios."""
    return safe_div(F.sum(_col(numerator)), F.sum(_col(denominator)))


def pct(numerator: Column | str, denominator: Column | str, digits: int | None = None) -> Column:
    """100 * numerator / denominator, optionally rounded half away from zero."""
    rate = F.lit(100.0) * safe_div(numerator, denominator)
    return rate if digits is None else round_half_up(rate, digits)
