"""Numeric column expressions shared by every KPI.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when a mean of doubles must not depend on partitioning: values
# are summed as decimals, which is associative, then converted back.
EXACT_SCALE = 8
EXACT_PRECISION = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half-to-even on the scaled binary value, like NumPy's ``round``.

    ``F.round`` rounds half-up and ``F.bround`` rounds the decimal text of a
    double, so 81.25 -> 81.3 or 2.675 -> 2.68; both differ from the
    ``rint(x * 10**k) / 10**k`` rule used for every published figure here.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """NULL-preserving clip. ``greatest``/``least`` skip NULLs, so guard them."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when either side is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column computed as a decimal, so it is order independent."""
    return F.sum(_col(c).cast(f"decimal({EXACT_PRECISION},{EXACT_SCALE})")).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column computed as a decimal (NULLs skipped)."""
    return F.avg(_col(c).cast(f"decimal({EXACT_PRECISION},{EXACT_SCALE})")).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def sample_stddev_int(c: Column | str) -> Column:
    """Sample standard deviation of an integer column from exact integer moments.

    ``stddev_samp`` accumulates doubles in partition order; for day counts the
    moments n, sum(x) and sum(x^2) are exact longs, which makes the result
    identical however the data is partitioned. NULL for fewer than two values.
    """
    x = _col(c).cast("long")
    n = F.count(x)
    s1 = F.sum(x).cast("decimal(38,0)")
    s2 = F.sum(x * x).cast("decimal(38,0)")
    num = (n.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    den = (n * (n - F.lit(1))).cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(num / den, F.lit(0.0))))
