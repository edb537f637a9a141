"""Price trends of materials, and the months in which they break."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import month_start
from supplyscope.operators.common import exact_percentiles
from supplyscope.workers import ship_by_value

ship_by_value(__name__)

#: Fewest months in a segment; a series needs twice as many.
SHORTEST = 6
#: A cut must lower the error by this many times what is left for each degree of freedom, and the
#: line it replaces must miss by more than this on average (squared, in logarithms).
GAIN, NOISE = 24.0, 1e-4


def _line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares line through the first 1, 2, ... values."""
    x, y = x - x[0], y - y[0]
    n = np.arange(1, len(x) + 1)
    sx, sy, sxx, sxy, syy = (np.cumsum(v) for v in (x, y, x * x, x * y, y * y))
    spread = np.where(n > 1, sxx - sx * sx / n, 1.0)
    return np.maximum(syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / spread, 0.0)


def segments(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series where its trend breaks: ranges of places, in order.

    A segment is cut in two where two lines fit best, if they fit so much
    better than one that chance doesn't explain it; the parts are cut again.
    """
    n = len(x)
    if n < 2 * SHORTEST:
        return [(0, n)]
    before, after = _line_errors(x, y), _line_errors(x[::-1], y[::-1])[::-1]
    cuts = np.arange(SHORTEST, n - SHORTEST + 1)
    errors = before[cuts - 1] + after[cuts]
    cut, both, one = int(cuts[np.argmin(errors)]), float(errors.min()), float(before[-1])
    if not (one - both > GAIN * both / (n - 4) and one / n > NOISE):
        return [(0, n)]
    return segments(x[:cut], y[:cut]) + [(cut + a, cut + b) for a, b in segments(x[cut:], y[cut:])]


_SEGMENTS = "material_name string, from_month date, to_month date, n_months bigint, yearly_change_pct double, is_break boolean"


def _material_segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("number")
    x, y = series["number"].to_numpy(float), series["value"].to_numpy(float)
    rows = []
    for a, b in segments(x, y):
        slope = np.polyfit(x[a:b] - x[a], y[a:b], 1)[0]
        change = 100 * math.expm1(12 * slope)
        rows.append((series["material_name"].iloc[0], series["month"].iloc[a], series["month"].iloc[b - 1], b - a, change, a > 0))
    return pd.DataFrame(rows, columns=["material_name", "from_month", "to_month", "n_months", "yearly_change_pct", "is_break"])


def material_price_breaks(po: DataFrame) -> DataFrame:
    """Each material's price trend as straight segments, with its yearly change in percent.

    The price of a month is the median unit price of its orders, exact copies
    counted once. A material whose price drifts steadily has one segment; every
    further one starts with a break. Materials with orders in fewer than 12
    months are left out. Tasks only see monthly medians, never orders.
    """
    priced = po.where("material_name is not null and order_date is not null and unit_price > 0").distinct()
    monthly = priced.select("material_name", month_start("order_date").alias("month"), "unit_price")
    medians = exact_percentiles(monthly, "unit_price", {"median": 0.5}, ("material_name", "month"))
    number = F.year("month") * 12 + F.month("month")
    series = medians.select("material_name", "month", number.alias("number"), F.log("median").alias("value"))
    long = series.groupBy("material_name").count().where(F.col("count") >= 2 * SHORTEST).select("material_name")
    return series.join(long, "material_name", "left_semi").groupBy("material_name").applyInPandas(_material_segments, _SEGMENTS)
