"""Exact rounding for sums, means and ratios of doubles.

Summing doubles in floating point gives results that depend on partitioning and
summation order, and rounding such a result to cents can then differ from run to
run. Here every value is turned into a whole number of millionths (half up on
the millionth), the millionths are summed as DECIMAL(38,0), and the mean, sum or
ratio is rounded half away from zero with integer division. The result is the
same on any partitioning and does not overflow for any realistic group size.

All helpers are plain JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
# Below this, millionths fit a long; larger values go through DECIMAL.
LONG_LIMIT = 1e12
SUM_TYPE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: Column | str) -> Column:
    """The value in millionths as DECIMAL(38,0), rounded half up; NULL when not finite.

    Values of 1e31 and more, which DECIMAL can't hold in millionths, count as not finite.
    """
    c = _col(c)
    large = (c.cast("double").try_cast("decimal(38,6)") * MICROS_PER_UNIT).try_cast(SUM_TYPE)
    return F.when(F.abs(c) < LONG_LIMIT, F.floor(c * float(MICROS_PER_UNIT) + 0.5).cast(SUM_TYPE)).when(
        F.abs(c) < 1e31, large
    )


def micro_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the values in millionths (DECIMAL(38,0))."""
    return F.sum(micros(c).cast(SUM_TYPE))


def value_count(c: Column | str) -> Column:
    """Aggregate: number of finite, non-NULL values (the divisor of an exact mean)."""
    return F.count(micros(c))


def half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number.

    Both operands must be integral. NULL when den is 0 or NULL.
    """
    d = F.abs(den)
    q = F.call_function("div", F.abs(num) * 2 + d, d * 2)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -q).otherwise(q))


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den for integral num and den, rounded half up to `places`, as a double."""
    scale = 10**places
    return half_up_div(num.cast(SUM_TYPE) * scale, den) / float(scale)


def mean_from_micros(micro_total: Column, n: Column, places: int = 2) -> Column:
    """Exact mean rounded half up from a millionth sum and a value count."""
    scale = 10**places
    return F.when(n > 0, half_up_div(micro_total, n * (MICROS_PER_UNIT // scale)) / float(scale))


def sum_from_micros(micro_total: Column, places: int = 2) -> Column:
    """Exact sum rounded half up from a millionth sum; NULL when there were no values."""
    scale = 10**places
    return half_up_div(micro_total, F.lit(MICROS_PER_UNIT // scale)) / float(scale)


def r2_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of the finite values, rounded half up to 2 places."""
    return mean_from_micros(micro_sum(c), value_count(c))


def r2_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the finite values, rounded half up to 2 places."""
    return sum_from_micros(micro_sum(c))


def whole_sixtieths(c: Column | str) -> Column:
    """A value that is a whole number of sixtieths (minutes from whole seconds), as that number."""
    c = _col(c)
    return F.when(F.abs(c) < 1e17, F.round(c * 60.0).cast("long"))


def r2_mean_sixtieths(c: Column | str) -> Column:
    """Aggregate: exact mean of values that are whole sixtieths, rounded half up to 2 places.

    Trip durations are whole seconds over 60, which millionths cannot hold
    exactly; summing the seconds keeps the mean exact.
    """
    s = whole_sixtieths(c)
    return mean_of_sixtieths(F.sum(s.cast(SUM_TYPE)), F.count(s))


def mean_of_sixtieths(sixtieths_total: Column, n: Column, places: int = 2) -> Column:
    """Exact mean rounded half up from a sum of sixtieths and a value count."""
    scale = 10**places
    return F.when(n > 0, half_up_div(sixtieths_total * scale, n * 60) / float(scale))


def exact_total(c: Column | str) -> Column:
    """Aggregate: sum of values given to the millionth, unrounded, independent of order.

    The millionth sum is exact; the result is the double nearest to it.
    """
    return (micro_sum(c).cast("double") / float(MICROS_PER_UNIT))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: unrounded mean of values given to the millionth, independent of order."""
    return micro_sum(c).cast("double") / (value_count(c).cast("double") * float(MICROS_PER_UNIT))


def r2(c: Column | str) -> Column:
    """Row-level half-up rounding of a double to 2 places, on its decimal text."""
    return F.round(_col(c), 2)
