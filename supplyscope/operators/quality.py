"""Inspection quality reports: grades, defect distribution, defect versus delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import days_between, exact_mean
from supplyscope.operators.common import top_k, with_share
from supplyscope.operators.scope import Scope, inspections_in_scope, orders_in_scope


def grade(defect: str = "defect_rate_pct", fail: float = 10.0, warn: float = 5.0):
    """Fail above ``fail``, Conditional above ``warn``, else Pass; NULL stays NULL."""
    d = F.col(defect)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d > F.lit(float(fail)), F.lit("Fail"))
        .when(d > F.lit(float(warn)), F.lit("Conditional"))
        .otherwise(F.lit("Pass"))
    )


def graded_inspections(qi: DataFrame, fail: float = 10.0, warn: float = 5.0) -> DataFrame:
    """Regrade every inspection and compare with the stored result."""
    return qi.select(
        "inspection_id",
        "defect_rate_pct",
        F.col("inspection_result").alias("stored_result"),
        grade("defect_rate_pct", fail, warn).alias("grade"),
    ).withColumn(
        "agrees",
        F.when(F.col("grade").isNull(), F.lit(None).cast("boolean")).otherwise(
            F.col("stored_result").eqNullSafe(F.col("grade"))
        ),
    )


def scoped_inspections(qi: DataFrame, gr: DataFrame, po: DataFrame, scope: Scope | None = None) -> DataFrame:
    return inspections_in_scope(qi, gr, orders_in_scope(po, scope))


def defect_histogram(
    qi: DataFrame, gr: DataFrame, po: DataFrame, scope: Scope | None = None, bin_width: float = 2.0
) -> DataFrame:
    """Counts of in-scope defect rates in half-open bins; 100 joins the bin below it."""
    w = float(bin_width)
    v = F.col("defect_rate_pct")
    start = F.lit(w) * F.floor(v / F.lit(w))
    start = F.when((v == 100.0) & (start == 100.0), F.lit(100.0 - w)).otherwise(start)
    return (
        scoped_inspections(qi, gr, po, scope)
        .where(v.between(0.0, 100.0))
        .groupBy(start.cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bin_start", (F.col("bin_start") + F.lit(w)).alias("bin_end"), "n")
        .orderBy("bin_start")
    )


def defect_vs_delay(qi: DataFrame, gr: DataFrame, po: DataFrame, scope: Scope | None = None) -> DataFrame:
    """In-scope inspections paired with their order's delay, supplier, category and quantity."""
    return (
        qi.select("inspection_id", "receipt_id", "inspection_date", "defect_rate_pct")
        .join(gr.select("receipt_id", "po_id"), "receipt_id")
        .join(
            orders_in_scope(po, scope).where(F.col("expected_delivery").isNotNull() & F.col("actual_delivery").isNotNull()).select(
                "po_id",
                "supplier_id",
                "category",
                "quantity",
                days_between("actual_delivery", "expected_delivery").alias("delay_days"),
            ),
            "po_id",
        )
        .select(
            "inspection_id",
            "receipt_id",
            "inspection_date",
            "defect_rate_pct",
            "supplier_id",
            "category",
            "quantity",
            "delay_days",
        )
    )


def defect_heatmap(pairs: DataFrame, sup: DataFrame, k: int = 15) -> DataFrame:
    """Mean defect rate by supplier name and inspection month for the k worst names.

    ``pairs`` is the output of :func:`defect_vs_delay`. Long form: every
    (kept name, month present among kept names) cell, 0 where empty.
    Inspections without a date count in the ranking, but have no month; those
    without a defect rate are left out.
    """
    rated = pairs.where(F.col("defect_rate_pct").isNotNull())
    named = rated.join(sup.select("supplier_id", "name"), "supplier_id").where(F.col("name").isNotNull())
    ranking = named.groupBy("name").agg(exact_mean("defect_rate_pct").alias("_mean"))
    kept = top_k(ranking, k, F.col("_mean").desc_nulls_last(), F.col("name").asc()).select("name")
    rows = (
        named.join(F.broadcast(kept), "name", "left_semi")
        .where(F.col("inspection_date").isNotNull())
        .withColumn("month", F.date_format("inspection_date", "yyyy-MM"))
    )
    cells = rows.groupBy("name", "month").agg(exact_mean("defect_rate_pct").alias("avg_defect_rate"))
    months = rows.select("month").distinct()
    # Both sides are bounded (k names, distinct months), so the grid is small.
    grid = kept.withColumn("_one", F.lit(1)).join(F.broadcast(months.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return (
        grid.join(cells, ["name", "month"], "left")
        .select("name", "month", F.coalesce("avg_defect_rate", F.lit(0.0)).alias("avg_defect_rate"))
        .orderBy("name", "month")
    )


def inspection_result_mix(qi: DataFrame, gr: DataFrame, po: DataFrame, scope: Scope | None = None) -> DataFrame:
    counts = (
        scoped_inspections(qi, gr, po, scope)
        .where(F.col("inspection_result").isNotNull())
        .groupBy("inspection_result")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_share(counts).select("inspection_result", "n", "pct")


def inspection_failure_rate(qi: DataFrame, gr: DataFrame, po: DataFrame) -> DataFrame:
    """Per supplier, share of inspections whose stored result is exactly 'Fail'.

    Inspections are traced receipt -> order to the supplier (every match
    counts); the failure counts are reduced per receipt before the join.
    """
    per_receipt = qi.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("inspection_result") == "Fail").alias("_fail")
    )
    return (
        gr.select("receipt_id", "po_id")
        .join(per_receipt, "receipt_id")
        .join(po.select("po_id", "supplier_id").where(F.col("supplier_id").isNotNull()), "po_id")
        .groupBy("supplier_id")
        .agg(F.sum("_n").alias("n_inspections"), F.sum("_fail").alias("n_failed"))
        .select(
            "supplier_id",
            "n_inspections",
            "n_failed",
            (F.lit(100.0) * F.col("n_failed").cast("double") / F.col("n_inspections").cast("double")).alias(
                "failure_rate_pct"
            ),
        )
        .orderBy("supplier_id")
    )
