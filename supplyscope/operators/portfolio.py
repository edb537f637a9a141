"""Portfolio-level delivery KPIs of the executive dashboard and the web API.

Every function is ``DataFrame -> DataFrame``. Supplier-grain figures are
aggregated before they meet the supplier dimension, so a supplier with a
huge share of the orders only ever contributes one pre-aggregated row to a
join; the group-by itself is combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import (
    as_date,
    date_lit,
    days_between,
    exact_mean,
    exact_sum,
    month_start,
    pct,
    round_half_even,
)
from supplyscope.operators.common import one_row, supplier_names, top_k, with_share
from supplyscope.operators.scope import (
    Scope,
    closed_status,
    completed,
    delivered,
    lead_time,
    orders_in_scope,
    with_actual,
)

AS_OF = _dt.date(2026, 4, 9)


def order_delivery_facts(po: DataFrame) -> DataFrame:
    """Each order with delay, lead time, on-time and breach flags and calendar parts."""
    return po.select(
        "po_id",
        "supplier_id",
        "status",
        days_between("actual_delivery", "expected_delivery").alias("delay_days"),
        lead_time().alias("lead_time"),
        days_between("expected_delivery", "order_date").alias("expected_lead_time"),
        (F.col("actual_delivery") <= F.col("expected_delivery")).alias("on_time"),
        (F.col("actual_delivery") > F.col("expected_delivery")).alias("sla_breach"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        round_half_even(F.col("quantity") * F.col("unit_price"), 2).alias("total_value_calc"),
    )


def executive_kpis(
    sup: DataFrame, po: DataFrame, qi: DataFrame, ct: DataFrame, scope: Scope | None = None, as_of=AS_OF
) -> DataFrame:
    """Six headline KPIs; the scope narrows the order KPIs only."""
    as_of_c = date_lit(as_date(as_of))
    scoped = orders_in_scope(po, scope)
    done = delivered(scoped)
    active = sup.agg(F.count_if(F.col("is_active") == 1).alias("active_suppliers"))
    delivery = done.agg(
        F.coalesce(
            round_half_even(pct(F.count_if(F.col("actual_delivery") <= F.col("expected_delivery")), F.count(F.lit(1))), 1),
            F.lit(0.0),
        ).alias("on_time_pct"),
        F.coalesce(round_half_even(F.avg(lead_time()), 1), F.lit(0.0)).alias("avg_lead_time"),
    )
    defects = qi.agg(F.coalesce(round_half_even(exact_mean("defect_rate_pct"), 1), F.lit(0.0)).alias("avg_defect_rate"))
    pending = scoped.agg(F.count_if(F.col("status") == "Pending").alias("open_orders"))
    expiring = ct.agg(
        F.count_if(F.col("end_date").between(as_of_c, F.date_add(as_of_c, 30))).alias("expiring_contracts")
    )
    return one_row(active, delivery, defects, pending, expiring).select(
        "active_suppliers", "on_time_pct", "avg_lead_time", "avg_defect_rate", "open_orders", "expiring_contracts"
    )


def top_on_time_suppliers(
    po: DataFrame, sup: DataFrame, scope: Scope | None = None, k: int = 10, benchmark: float = 85.0
) -> DataFrame:
    """The k suppliers with the highest rounded on-time percentage."""
    per_supplier = delivered(orders_in_scope(po, scope)).groupBy("supplier_id").agg(
        round_half_even(
            pct(F.count_if(F.col("actual_delivery") <= F.col("expected_delivery")), F.count(F.lit(1))), 1
        ).alias("on_time_pct")
    )
    best = top_k(per_supplier, k, F.col("on_time_pct").desc(), F.col("supplier_id").asc())
    return (
        best.join(supplier_names(sup), "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "on_time_pct",
            (F.col("on_time_pct") >= F.lit(float(benchmark))).alias("meets_benchmark"),
        )
        .orderBy(F.col("on_time_pct").desc(), F.col("supplier_id").asc())
    )


def order_status_mix(po: DataFrame, scope: Scope | None = None) -> DataFrame:
    counts = (
        orders_in_scope(po, scope).where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    )
    return with_share(counts).select("status", "n", "pct")


def monthly_order_volume(po: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Order count and stored order value by order month, all statuses."""
    return (
        orders_in_scope(po, scope)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("po_count"), F.coalesce(exact_sum("total_value"), F.lit(0.0)).alias("total_value"))
        .orderBy("month")
    )


def category_lead_time(po: DataFrame, scope: Scope | None = None) -> DataFrame:
    return (
        delivered(orders_in_scope(po, scope))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(round_half_even(F.avg(lead_time()), 1).alias("lead_time"))
        .orderBy(F.col("lead_time").asc_nulls_last(), "category")
    )


def seasonality_ratio(po: DataFrame, peak_quarter: int = 3) -> DataFrame:
    """Orders in the peak quarter against the mean of the other three quarters."""
    agg = po.agg(
        F.count_if(F.quarter("order_date") == peak_quarter).alias("peak_n"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        "peak_n",
        ((F.col("_all") - F.col("peak_n")).cast("double") / F.lit(3.0)).alias("other_avg"),
    ).select(
        "peak_n",
        "other_avg",
        (F.col("peak_n").cast("double") / F.greatest(F.col("other_avg"), F.lit(1.0))).alias("ratio"),
    )


def sla_breach_ranking(po: DataFrame, sup: DataFrame, scope: Scope | None = None, k: int = 15) -> DataFrame:
    """The k suppliers with the most late deliveries, in display order (fewest first)."""
    per_supplier = with_actual(orders_in_scope(po, scope)).groupBy("supplier_id").agg(
        F.count_if(F.col("actual_delivery") > F.col("expected_delivery")).alias("breach")
    )
    worst = top_k(per_supplier, k, F.col("breach").desc(), F.col("supplier_id").asc())
    return (
        worst.join(supplier_names(sup), "supplier_id", "left")
        .select("supplier_id", "name", "breach")
        .orderBy(F.col("breach").asc(), F.col("supplier_id").desc())
    )


def top_volume_suppliers(po: DataFrame, k: int = 5) -> DataFrame:
    """The k suppliers with the most completed orders (positive lead time)."""
    counts = completed(po).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.col("n").desc(), F.col("supplier_id").asc())


def portfolio_summary(
    sup: DataFrame, po: DataFrame, anomalies: DataFrame, generated_at: _dt.datetime | None = None
) -> DataFrame:
    """Unfiltered headline figures of the web API."""
    generated_at = generated_at or _dt.datetime(2026, 4, 9, 0, 0, 0)
    active = sup.agg(F.count_if(F.col("is_active") == 1).alias("active_suppliers"))
    closed = closed_status()
    orders = po.agg(
        F.count_if(closed).alias("completed_purchase_orders"),
        F.count_if(closed & (F.col("actual_delivery") <= F.col("expected_delivery"))).alias("_on_time"),
        F.avg(F.when(closed, lead_time())).alias("_lead"),
        F.count_if(F.col("status") == "Pending").alias("open_purchase_orders"),
        F.count_if(F.col("status") == "Delayed").alias("delayed_orders"),
    )
    flagged = anomalies.agg(F.count_if(F.col("is_anomaly") == 1).alias("anomaly_count"))
    return one_row(active, orders, flagged).select(
        "active_suppliers",
        "completed_purchase_orders",
        round_half_even(
            pct(F.col("_on_time"), F.greatest(F.col("completed_purchase_orders"), F.lit(1))), 2
        ).alias("on_time_delivery_pct"),
        F.when(F.col("completed_purchase_orders") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("_lead"), 2))
        .alias("average_lead_time_days"),
        "open_purchase_orders",
        "delayed_orders",
        "anomaly_count",
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )


def monthly_supplier_kpis(po: DataFrame, gr: DataFrame, qi: DataFrame, comm: DataFrame) -> DataFrame:
    """Per supplier and calendar month: orders, on-time share, lead, defects, response."""
    keys = ["supplier_id", "month"]
    orders = po.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    is_done = closed_status() & F.col("actual_delivery").isNotNull()
    order_kpis = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"),
        pct(
            F.count_if(is_done & (F.col("actual_delivery") <= F.col("expected_delivery"))),
            F.nullif(F.count_if(is_done), F.lit(0)),
        ).alias("on_time_pct"),
        F.avg(F.when(is_done, lead_time())).alias("avg_lead_time"),
    )
    defects = (
        qi.select("receipt_id", "defect_rate_pct")
        .join(gr.select("receipt_id", "po_id"), "receipt_id")
        .join(orders.select("po_id", *keys), "po_id")
        .groupBy(*keys)
        .agg(exact_mean("defect_rate_pct").alias("avg_defect_rate"))
    )
    responses = (
        comm.where(F.col("comm_date").isNotNull())
        .groupBy("supplier_id", month_start("comm_date").alias("month"))
        .agg(exact_mean(F.when(F.col("resolved") == "Yes", F.col("response_time_hours"))).alias("avg_response_hours"))
    )
    return (
        order_kpis.join(defects, keys, "left")
        .join(responses, keys, "full")
        .select(
            *keys,
            F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
            "on_time_pct",
            "avg_lead_time",
            "avg_defect_rate",
            "avg_response_hours",
        )
    )


def _price_variance(po: DataFrame, sup: DataFrame) -> DataFrame:
    """Orders with (unit_price - baseline index) / baseline index * 100 of their supplier."""
    return (
        po.select("supplier_id", "category", "order_date", "unit_price")
        .join(sup.select("supplier_id", "baseline_price_index"), "supplier_id")
        .select(
            "supplier_id",
            "category",
            "order_date",
            (
                F.try_divide(F.col("unit_price") - F.col("baseline_price_index"), F.col("baseline_price_index"))
                * F.lit(100.0)
            ).alias("cost_variance_pct"),
        )
        .where(F.col("cost_variance_pct").isNotNull())
    )


def cost_variance_by_supplier(po: DataFrame, sup: DataFrame) -> DataFrame:
    """Mean and largest price variance against each supplier's baseline index.

    The variance is linear in the price, so orders are reduced to one row per
    supplier before they meet the index.
    """
    prices = (
        po.where(F.col("unit_price").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_mean("unit_price").alias("mean"),
            F.min("unit_price").alias("least"),
            F.max("unit_price").alias("most"),
        )
    )
    base = F.col("baseline_price_index")
    mean, least, most = ((F.col(c) - base) / base * 100.0 for c in ("mean", "least", "most"))
    return (
        prices.join(sup.where(base != 0).select("supplier_id", "baseline_price_index"), "supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.sum("n").alias("n_orders"),
            F.avg(mean).alias("cost_variance_pct"),
            F.max(F.greatest(least, most)).alias("max_cost_variance_pct"),
        )
        .orderBy("supplier_id")
    )


def cost_variance_by_month(po: DataFrame, sup: DataFrame) -> DataFrame:
    """Mean price variance per order category and order month, to follow price drift."""
    return (
        _price_variance(po, sup)
        .where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), exact_mean("cost_variance_pct").alias("cost_variance_pct"))
        .orderBy("category", "month")
    )
