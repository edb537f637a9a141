"""Column-level helpers: rounding, clipping, exact means, date buckets."""

from supplyscope.functions.dates import as_date, date_lit, days_between, month_start, quarter_start
from supplyscope.functions.numeric import (
    clip,
    exact_mean,
    exact_sum,
    pct,
    round_half_even,
    safe_ratio,
    sample_stddev_int,
)

__all__ = [
    "as_date",
    "clip",
    "date_lit",
    "days_between",
    "exact_mean",
    "exact_sum",
    "month_start",
    "pct",
    "quarter_start",
    "round_half_even",
    "safe_ratio",
    "sample_stddev_int",
]
