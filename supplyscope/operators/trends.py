"""Changes over time: supplier risk and quality trends, and the open-order backlog."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions import date_lit, exact_mean, month_start, round_half_even

RISK_ORDER = ("Low", "Medium", "High")


def supplier_risk_trend(quarterly: DataFrame) -> DataFrame:
    """Change of risk score and label from each supplier's previous quarter with orders.

    ``quarterly`` is the output of ``risk.quarterly_risk_scores``. A supplier's
    first quarter has nothing to compare with and gives no row.
    """
    by_quarter = Window.partitionBy("supplier_id").orderBy("quarter")
    before = F.lag(F.struct("quarter", "risk_score", "risk_label")).over(by_quarter)
    rows = quarterly.withColumn("_before", before).where(F.col("_before").isNotNull())
    levels = F.array(*map(F.lit, RISK_ORDER))
    step = F.array_position(levels, F.col("risk_label")) - F.array_position(levels, F.col("_before.risk_label"))
    change = round_half_even(F.col("risk_score") - F.col("_before.risk_score"), 2)
    return rows.select(
        "supplier_id",
        "quarter",
        F.col("_before.quarter").alias("previous_quarter"),
        "risk_score",
        F.col("_before.risk_score").alias("previous_score"),
        change.alias("score_change"),
        "risk_label",
        F.col("_before.risk_label").alias("previous_label"),
        F.when(step > 0, "worse").when(step < 0, "better").otherwise("same").alias("label_change"),
        (change > 0).alias("is_rising"),
    )


def supplier_defect_trend(qi: DataFrame, gr: DataFrame, po: DataFrame, least_months: int = 12) -> DataFrame:
    """Straight line through each supplier's monthly mean defect rate, and whether it rises.

    Suppliers with fewer than ``least_months`` months of inspections are left
    out. A slope within two standard errors of 0 counts as steady.
    """
    rates = qi.where(F.col("inspection_date").isNotNull() & F.col("defect_rate_pct").isNotNull()).distinct()
    monthly = (
        rates.join(gr.select("receipt_id", "po_id").distinct(), "receipt_id")
        .join(po.where(F.col("supplier_id").isNotNull()).select("po_id", "supplier_id").distinct(), "po_id")
        .groupBy("supplier_id", month_start("inspection_date").alias("month"))
        .agg(exact_mean("defect_rate_pct").alias("y"))
    )
    first = F.min("month").over(Window.partitionBy("supplier_id"))
    x = (F.year("month") - F.year(first)) * 12 + F.month("month") - F.month(first)
    sums = (
        monthly.withColumn("x", x.cast("double"))
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("start_level"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.max("x").alias("last"),
            (F.min("y") == F.max("y")).alias("flat"),
        )
        .where(F.col("n_months") >= least_months)
    )
    slope = F.col("slope")
    residual = F.greatest(F.col("syy") - slope * slope * F.col("sxx"), F.lit(0.0))
    error = F.sqrt(residual / (F.col("n_months") - 2) / F.col("sxx"))
    steady = F.col("flat") | (F.abs(slope) <= 2 * error)
    return sums.select(
        "supplier_id",
        "n_months",
        slope.alias("slope_per_month"),
        "start_level",
        (F.col("start_level") + slope * F.col("last")).alias("end_level"),
        F.when(steady, "steady").when(slope < 0, "improving").otherwise("worsening").alias("trend"),
    )


def monthly_open_backlog(
    po: DataFrame, first: _dt.date = _dt.date(2023, 1, 1), last: _dt.date = _dt.date(2026, 3, 1)
) -> DataFrame:
    """Open and overdue orders, and their value, at each month end per order category.

    ``first`` and ``last`` are days in the first and last month. Orders are
    first counted by the months in which they open, close and fall due; only
    these few counts are then spread over the months between.
    """
    ended = F.col("actual_delivery").isNotNull()
    known = F.col("order_date").isNotNull() & (ended | (F.col("status") == "Pending")) & ~F.col("status").eqNullSafe("Cancelled")
    start, stop = F.trunc(date_lit(first), "month"), F.trunc(date_lit(last), "month")
    spans = (
        po.where(known)
        .distinct()
        .groupBy(
            "category",
            F.greatest(month_start("order_date"), start).alias("opens"),
            # An order delivered within a month is no longer open at its end.
            F.least(F.add_months(month_start("actual_delivery"), -1), stop).alias("closes"),
            month_start(F.date_add("expected_delivery", 1)).alias("overdue"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_value").cast("decimal(28,8)")).alias("value"))
        .where("opens <= closes")
    )
    months = spans.withColumn("month", F.explode(F.sequence("opens", "closes", F.expr("interval 1 month"))))
    return months.groupBy(F.last_day("month").alias("month_end"), "category").agg(
        F.sum("n").alias("n_open"),
        F.sum(F.when(F.col("month") >= F.col("overdue"), F.col("n")).otherwise(0)).alias("n_overdue"),
        F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("open_value"),
    )
