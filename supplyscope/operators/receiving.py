"""Goods receipts against orders and by warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import exact_sum
from supplyscope.operators.scope import closed_status


def order_receipt_reconciliation(po: DataFrame, gr: DataFrame) -> DataFrame:
    """Every delivered order, and every order with a receipt, against all its receipts.

    Receipts without a po_id form one row. Exact copies of a row count once.
    Should different orders share a po_id, the smallest supplier_id decides.
    """
    orders = (
        po.where(F.col("po_id").isNotNull())
        .groupBy("po_id")
        .agg(
            F.min(F.struct("supplier_id", "quantity", "unit_price")).alias("order"),
            F.max(F.coalesce(closed_status(), F.lit(False))).alias("closed"),
        )
    )
    receipts = (
        gr.distinct()
        .groupBy("po_id")
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            exact_sum("received_quantity").alias("received_quantity"),
            exact_sum(F.when(F.col("condition") == "Rejected", F.col("received_quantity"))).alias("rejected_quantity"),
        )
    )
    ordered, received = F.col("order.quantity"), F.col("received_quantity")
    outcome = (
        F.when(F.col("order").isNull(), "no_order")
        .when(F.col("n_receipts").isNull(), "no_receipt")
        .when(ordered.isNull() | received.isNull(), "unknown")
        .when(received < ordered, "short")
        .when(received > ordered, "over")
        .otherwise("match")
    )
    missing = (ordered - F.coalesce(received, F.lit(0.0))) * F.col("order.unit_price")
    return (
        orders.join(receipts, "po_id", "full")
        .where(F.col("closed") | F.col("n_receipts").isNotNull())
        .withColumn("outcome", outcome)
        .select(
            "po_id",
            F.col("order.supplier_id").alias("supplier_id"),
            ordered.alias("ordered_quantity"),
            F.coalesce("n_receipts", F.lit(0)).cast("long").alias("n_receipts"),
            "received_quantity",
            F.coalesce("rejected_quantity", F.lit(0.0)).alias("rejected_quantity"),
            "outcome",
            F.when(F.col("outcome").isin("short", "no_receipt"), missing)
            .when(F.col("outcome").isin("over", "match"), 0.0)
            .alias("missing_value"),
        )
    )


def warehouse_receipt_quality(gr: DataFrame, qi: DataFrame) -> DataFrame:
    """Receipts by condition, and the mean defect rate found on inspection, per warehouse.

    Inspections are reduced to one row per receipt before they meet the
    receipts, so a large warehouse is only ever summed up.
    """
    condition = F.col("condition")
    receipts = (
        gr.distinct()
        .groupBy("warehouse_location", "receipt_id")
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            *(F.count_if(condition == c).alias(f"n_{c.lower()}") for c in ("Accepted", "Partial", "Rejected")),
        )
    )
    inspections = (
        qi.distinct()
        .groupBy("receipt_id")
        .agg(
            F.count(F.lit(1)).alias("n_inspections"),
            F.count("defect_rate_pct").alias("n_rates"),
            F.sum(F.col("defect_rate_pct").cast("decimal(28,8)")).alias("rates"),
        )
    )
    kinds = ["n_accepted", "n_partial", "n_rejected"]
    totals = (
        receipts.join(inspections, "receipt_id", "left")
        .groupBy("warehouse_location")
        .agg(*(F.sum(c).alias(c) for c in ["n_receipts", *kinds, "n_inspections", "n_rates", "rates"]))
    )
    return totals.select(
        "warehouse_location",
        "n_receipts",
        *kinds,
        (F.col("n_receipts") - F.col("n_accepted") - F.col("n_partial") - F.col("n_rejected")).alias("n_other"),
        F.coalesce("n_inspections", F.lit(0)).cast("long").alias("n_inspections"),
        F.try_divide(F.col("rates").cast("double"), F.col("n_rates").cast("double")).alias("avg_defect_rate"),
    )
