"""Supplier risk: per-supplier features, rule labels, weighted score and views.

Each fact table is aggregated to supplier grain *before* it meets another
fact table or the supplier dimension. That keeps repeated and multi-matched
rows counted exactly as the definitions say, and means a supplier holding a
large share of the orders becomes one row before any join. Every feature
builder takes ``keys`` so the same code produces per-quarter features.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import (
    as_date,
    clip,
    date_lit,
    exact_mean,
    exact_sum,
    pct,
    quarter_start,
    round_half_even,
    safe_ratio,
)
from supplyscope.operators.common import exact_percentiles, one_row
from supplyscope.operators.scope import delivered, lead_time, with_actual

AS_OF = _dt.date(2026, 4, 9)

# Defaults for a supplier without activity in a feature's source table.
FEATURE_DEFAULTS: dict[str, object] = {
    "on_time_rate": 50.0,
    "avg_lead_time_days": 15.0,
    "lead_time_variance": 5.0,
    "sla_breach_count": 0,
    "avg_defect_rate": 5.0,
    "response_time_avg_hours": 24.0,
    "po_fulfillment_rate": 90.0,
    "contract_compliance": 0,
}

FEATURE_COLUMNS = (
    "on_time_rate",
    "avg_lead_time_days",
    "lead_time_variance",
    "sla_breach_count",
    "avg_defect_rate",
    "response_time_avg_hours",
    "po_fulfillment_rate",
    "contract_compliance",
)

RISK_LABELS = ("High", "Low", "Medium")


# ---------------------------------------------------------------- delivery

def delivery_moments() -> list[Column]:
    """Additive per-supplier moments of completed orders.

    Only counts and integer sums, so partial aggregation is exact and the same
    expressions drive the batch report and the streaming one.
    """
    lead = lead_time().cast("long")
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("actual_delivery") <= F.col("expected_delivery")).alias("n_on_time"),
        F.count_if(F.col("actual_delivery") > F.col("expected_delivery")).alias("sla_breach_count"),
        F.count(lead).alias("n_lead"),
        F.sum(lead).alias("sum_lead"),
        F.sum(lead * lead).alias("sum_lead_sq"),
    ]


def delivery_stats_from_moments(m: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    n_lead = F.col("n_lead").cast("decimal(38,0)")
    s1 = F.col("sum_lead").cast("decimal(38,0)")
    s2 = F.col("sum_lead_sq").cast("decimal(38,0)")
    var = ((n_lead * s2 - s1 * s1).cast("double")) / (F.col("n_lead") * (F.col("n_lead") - 1)).cast("double")
    return m.select(
        *keys,
        round_half_even(pct(F.col("n_on_time"), F.col("n_orders")), 2).alias("on_time_rate"),
        (F.col("sum_lead").cast("double") / F.nullif(F.col("n_lead"), F.lit(0)).cast("double")).alias(
            "avg_lead_time_days"
        ),
        F.when(F.col("n_lead") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)).alias(
            "lead_time_variance"
        ),
        F.col("sla_breach_count").cast("long").alias("sla_breach_count"),
    )


def supplier_delivery_stats(po: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    """On-time rate, lead-time mean and spread, and late count over completed orders."""
    m = delivered(po).groupBy(*keys).agg(*delivery_moments())
    return delivery_stats_from_moments(m, keys)


# ---------------------------------------------------------------- other facts

def receipt_orders(gr: DataFrame, po: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Receipts paired with every order row of their po_id."""
    return gr.select("receipt_id", "po_id", "received_quantity").join(
        po.select("po_id", "supplier_id", "quantity", *extra), "po_id"
    )


_DEC = "decimal(18,8)"


def receipt_facts(qi: DataFrame, gr: DataFrame, po: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    """Defect and fulfillment sums per key from one pass over receipt-order pairs.

    Inspections are first reduced to one row per receipt (count and decimal
    sum of defect rates). Joined onto every (receipt, order) pair, the sums
    reproduce the inspection -> receipt -> order join exactly, with one
    shuffle of receipts and orders instead of one per feature, and a receipt
    inspected many times never multiplies rows.
    """
    extra = [k for k in keys if k != "supplier_id"]
    per_receipt = qi.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("_n_insp"),
        F.count("defect_rate_pct").alias("_n_def"),
        F.sum(F.col("defect_rate_pct").cast(_DEC)).alias("_sum_def"),
    )
    pairs = receipt_orders(gr, po, extra).join(per_receipt, "receipt_id", "left")
    ratio = clip(safe_ratio(F.col("received_quantity") * F.lit(100.0), F.col("quantity")), 0.0, 100.0)
    return pairs.groupBy(*keys).agg(
        F.coalesce(F.sum("_n_insp"), F.lit(0)).alias("n_inspection_pairs"),
        F.sum("_n_def").alias("_n_def"),
        F.sum("_sum_def").alias("_sum_def"),
        F.avg(ratio.cast(_DEC)).cast("double").alias("_fulfil"),
        exact_sum("received_quantity").alias("received_total"),
        exact_sum("quantity").alias("ordered_total"),
    ).select(
        *keys,
        "n_inspection_pairs",
        round_half_even(
            (F.col("_sum_def") / F.col("_n_def").cast("decimal(20,0)")).cast("double"), 2
        ).alias("avg_defect_rate"),
        round_half_even("_fulfil", 2).alias("po_fulfillment_rate"),
        "received_total",
        "ordered_total",
    )


def supplier_defect_rate(
    qi: DataFrame, gr: DataFrame, po: DataFrame, keys: Sequence[str] = ("supplier_id",)
) -> DataFrame:
    """Mean defect rate over inspection -> receipt -> order matches, per supplier."""
    return (
        receipt_facts(qi, gr, po, keys)
        .where(F.col("supplier_id").isNotNull() & (F.col("n_inspection_pairs") > 0))
        .select(*keys, "avg_defect_rate")
    )


def supplier_response_time(comm: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    return (
        comm.where((F.col("resolved") == "Yes") & F.col("response_time_hours").isNotNull())
        .groupBy(*keys)
        .agg(round_half_even(exact_mean("response_time_hours"), 2).alias("response_time_avg_hours"))
    )


def receipt_pairs(gr: DataFrame, po: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Receipts paired with every order row of their po_id."""
    return receipt_orders(gr, po, extra)


def supplier_fulfillment(gr: DataFrame, po: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    """Mean per-receipt fulfillment, each receipt capped to 0..100 percent."""
    extra = [k for k in keys if k != "supplier_id"]
    ratio = clip(safe_ratio(F.col("received_quantity") * F.lit(100.0), F.col("quantity")), 0.0, 100.0)
    return (
        receipt_pairs(gr, po, extra)
        .groupBy(*keys)
        .agg(round_half_even(F.avg(ratio.cast(_DEC)).cast("double"), 2).alias("po_fulfillment_rate"))
    )


def supplier_contract_compliance(ct: DataFrame) -> DataFrame:
    """1 when the supplier holds at least one contract in status exactly 'Active'."""
    return ct.groupBy("supplier_id").agg(
        F.max(F.when(F.col("renewal_status") == "Active", 1).otherwise(0)).cast("int").alias("contract_compliance")
    )


def active_suppliers(sup: DataFrame) -> DataFrame:
    return sup.where(F.col("is_active") == 1)


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill the features of suppliers without activity."""
    out = df
    for c, v in FEATURE_DEFAULTS.items():
        cast = "long" if c == "sla_breach_count" else ("int" if c == "contract_compliance" else "double")
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)).cast(cast))
    return out


def supplier_features(
    sup: DataFrame, po: DataFrame, gr: DataFrame, qi: DataFrame, comm: DataFrame, ct: DataFrame
) -> DataFrame:
    """Eight risk features for every active supplier, defaults where inactive."""
    base = active_suppliers(sup).select("supplier_id", "name", "category")
    joined = (
        base.join(supplier_delivery_stats(po), "supplier_id", "left")
        .join(_receipt_features(qi, gr, po), "supplier_id", "left")
        .join(supplier_response_time(comm), "supplier_id", "left")
        .join(supplier_contract_compliance(ct), "supplier_id", "left")
    )
    return with_defaults(joined).select("supplier_id", "name", "category", *FEATURE_COLUMNS)


def _receipt_features(qi: DataFrame, gr: DataFrame, po: DataFrame, keys: Sequence[str] = ("supplier_id",)) -> DataFrame:
    """Defect rate (only where an inspection matched) and fulfillment per key."""
    return receipt_facts(qi, gr, po, keys).select(
        *keys,
        F.when(F.col("n_inspection_pairs") > 0, F.col("avg_defect_rate")).alias("avg_defect_rate"),
        "po_fulfillment_rate",
    )


# ---------------------------------------------------------------- rules

def risk_label_expr(high_breaches: int = 5, low_breaches: int = 1) -> Column:
    on, defect, breaches = F.col("on_time_rate"), F.col("avg_defect_rate"), F.col("sla_breach_count")
    return (
        F.when((on < 70) | (defect > 10) | (breaches > high_breaches), F.lit("High"))
        .when((on > 90) & (defect < 3) & (breaches <= low_breaches), F.lit("Low"))
        .otherwise(F.lit("Medium"))
    )


def risk_score_expr() -> Column:
    raw = F.lit(100.0) - (
        F.lit(0.3) * F.col("on_time_rate")
        + F.lit(0.3) * (F.lit(100.0) - F.lit(5.0) * F.col("avg_defect_rate"))
        + F.lit(0.2) * F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(0.5) * F.col("response_time_avg_hours"))
        + F.lit(0.2) * F.col("po_fulfillment_rate")
    )
    return round_half_even(clip(raw, 0.0, 100.0), 2)


def supplier_risk_labels(features: DataFrame, high_breaches: int = 5, low_breaches: int = 1) -> DataFrame:
    return features.select(
        "supplier_id",
        "on_time_rate",
        "avg_defect_rate",
        "sla_breach_count",
        risk_label_expr(high_breaches, low_breaches).alias("risk_label"),
    )


def supplier_risk_score(features: DataFrame) -> DataFrame:
    return features.select("supplier_id", risk_score_expr().alias("risk_score"))


def scored_features(features: DataFrame, high_breaches: int = 5, low_breaches: int = 1) -> DataFrame:
    """Features with ``risk_score`` and ``risk_label`` added (one pass, no join)."""
    return features.withColumn("risk_score", risk_score_expr()).withColumn(
        "risk_label", risk_label_expr(high_breaches, low_breaches)
    )


def risk_label_mix(labels: DataFrame) -> DataFrame:
    return labels.groupBy("risk_label").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- views

def supplier_scorecard(scored: DataFrame, sup: DataFrame, po: DataFrame) -> DataFrame:
    """Risk score and label with country and mean lead time over all delivered orders."""
    lead = with_actual(po).groupBy("supplier_id").agg(F.avg(lead_time()).alias("_lead"))
    return (
        scored.join(sup.select("supplier_id", "country"), "supplier_id", "left")
        .join(lead, "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "category",
            "country",
            "on_time_rate",
            "avg_defect_rate",
            F.coalesce(round_half_even("_lead", 1), F.lit(0.0)).alias("avg_lead_time"),
            "risk_score",
            "risk_label",
        )
    )


def with_radar_inputs(scored: DataFrame, comm: DataFrame, gr: DataFrame, po: DataFrame) -> DataFrame:
    """``scored`` plus the two aggregates the radar needs (resolved hours, receipt sums)."""
    hours = (
        comm.where((F.col("resolved") == "Yes") & F.col("response_time_hours").isNotNull())
        .groupBy("supplier_id")
        .agg(exact_mean("response_time_hours").alias("_hours"))
    )
    received = receipt_pairs(gr, po).groupBy("supplier_id").agg(
        exact_sum("received_quantity").alias("_received"), exact_sum("quantity").alias("_ordered")
    )
    return scored.join(hours, "supplier_id", "left").join(received, "supplier_id", "left")


def radar_axes() -> list[Column]:
    """The five 0-100 axes over a frame built by :func:`with_radar_inputs`."""
    fulfil = F.when(
        F.col("_ordered") > 0,
        F.least(F.lit(100.0), F.lit(100.0) * F.coalesce(F.col("_received"), F.lit(0.0)) / F.col("_ordered")),
    ).otherwise(F.lit(90.0))
    return [
        F.col("on_time_rate").alias("delivery"),
        F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(5.0) * F.col("avg_defect_rate")).alias("quality"),
        clip(F.lit(100.0) - F.lit(1.5) * F.coalesce(F.col("_hours"), F.lit(48.0)), 0.0, 100.0).alias("responsiveness"),
        clip(F.lit(100.0) - F.abs(F.col("risk_score") - F.lit(50.0)), 0.0, 100.0).alias("cost_compliance"),
        fulfil.alias("fulfillment"),
    ]


def supplier_radar(scored: DataFrame, comm: DataFrame, gr: DataFrame, po: DataFrame) -> DataFrame:
    """Five 0-100 axes: delivery, quality, responsiveness, cost compliance, fulfillment."""
    return with_radar_inputs(scored, comm, gr, po).select("supplier_id", *radar_axes())


def category_benchmark(features: DataFrame) -> DataFrame:
    return (
        features.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(exact_mean("on_time_rate").alias("delivery"), exact_mean("avg_defect_rate").alias("_defect"))
        .select(
            "category",
            "delivery",
            F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(5.0) * F.col("_defect")).alias("quality"),
            F.lit(60.0).alias("responsiveness"),
            F.lit(65.0).alias("cost_compliance"),
            F.lit(90.0).alias("fulfillment"),
        )
    )


def performance_ranking(scored: DataFrame) -> DataFrame:
    perf = (
        F.lit(0.3) * F.col("on_time_rate")
        + F.lit(0.3) * (F.lit(100.0) - F.col("avg_defect_rate"))
        + F.lit(0.4) * (F.lit(100.0) - F.col("risk_score"))
    )
    return scored.select("supplier_id", "name", "risk_label", round_half_even(perf, 1).alias("perf_score")).orderBy(
        "perf_score", "supplier_id"
    )


def supplier_quadrant(scored: DataFrame, po: DataFrame) -> DataFrame:
    spend = po.groupBy("supplier_id").agg(F.coalesce(exact_sum("total_value"), F.lit(0.0)).alias("_spend"))
    total = F.coalesce(F.col("_spend"), F.lit(100000.0))
    on, defect = F.col("on_time_rate"), F.col("avg_defect_rate")
    quadrant = (
        F.when((on >= 85) & (defect <= 5), F.lit("Champions"))
        .when(on >= 85, F.lit("Quality Risk"))
        .when(defect <= 5, F.lit("Delivery Risk"))
        .otherwise(F.lit("Critical"))
    )
    return (
        scored.join(spend, "supplier_id", "left")
        .withColumn("total_value", total)
        .select(
            "supplier_id",
            "on_time_rate",
            "avg_defect_rate",
            "risk_label",
            "total_value",
            F.when(F.col("total_value") >= 0, F.sqrt("total_value") / F.lit(80.0)).alias("bubble_size"),
            quadrant.alias("quadrant"),
        )
    )


def quarterly_risk_scores(
    sup: DataFrame,
    po: DataFrame,
    gr: DataFrame,
    qi: DataFrame,
    comm: DataFrame,
    ct: DataFrame,
    high_breaches: int = 5,
    low_breaches: int = 1,
) -> DataFrame:
    """Risk score and label of each active supplier per calendar quarter with orders."""
    keys = ("supplier_id", "quarter")
    po_q = po.where(F.col("order_date").isNotNull()).withColumn("quarter", quarter_start("order_date"))
    comm_q = comm.where(F.col("comm_date").isNotNull()).withColumn("quarter", quarter_start("comm_date"))
    base = (
        po_q.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .join(active_suppliers(sup).select("supplier_id"), "supplier_id", "left_semi")
    )
    joined = (
        base.join(supplier_delivery_stats(po_q, keys), list(keys), "left")
        .join(_receipt_features(qi, gr, po_q, keys), list(keys), "left")
        .join(supplier_response_time(comm_q, keys), list(keys), "left")
        .join(supplier_contract_compliance(ct), "supplier_id", "left")
    )
    scored = scored_features(with_defaults(joined), high_breaches, low_breaches)
    return scored.select(
        "supplier_id", "quarter", "n_orders", "on_time_rate", "avg_defect_rate", "risk_score", "risk_label"
    )


def category_risk_rollup(scorecard: DataFrame) -> DataFrame:
    label = F.col("risk_label")
    return scorecard.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_suppliers"),
        F.count_if(label == "High").alias("n_high"),
        F.count_if(label == "Medium").alias("n_medium"),
        F.count_if(label == "Low").alias("n_low"),
        exact_mean("risk_score").alias("mean_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )


def supplier_profile(
    scored: DataFrame,
    po: DataFrame,
    gr: DataFrame,
    comm: DataFrame,
    ct: DataFrame,
    as_of=AS_OF,
) -> DataFrame:
    """One wide row per active supplier: score, label, radar axes and activity counts.

    Built on one lineage of ``scored`` so the supplier features are computed
    once for every column of the profile.
    """
    as_of_c = date_lit(as_date(as_of))
    orders = po.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(exact_sum("total_value"), F.lit(0.0)).alias("total_spend")
    )
    comms = comm.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_communications"),
        F.count_if(~F.col("resolved").eqNullSafe(F.lit("Yes"))).alias("open_communications"),
    )
    contracts = ct.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.min(F.when(F.col("end_date") >= as_of_c, F.col("end_date"))).alias("next_contract_end"),
    )
    return (
        with_radar_inputs(scored, comm, gr, po)
        .select("supplier_id", "risk_score", "risk_label", *radar_axes())
        .join(orders, "supplier_id", "left")
        .join(comms, "supplier_id", "left")
        .join(contracts, "supplier_id", "left")
        .select(
            "supplier_id",
            "risk_score",
            "risk_label",
            "delivery",
            "quality",
            "responsiveness",
            "cost_compliance",
            "fulfillment",
            F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
            F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
            F.coalesce("n_communications", F.lit(0)).cast("long").alias("n_communications"),
            F.coalesce("open_communications", F.lit(0)).cast("long").alias("open_communications"),
            F.coalesce("n_contracts", F.lit(0)).cast("long").alias("n_contracts"),
            "next_contract_end",
        )
    )


def risk_score_summary(scores: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles (exact, linear interpolation) and max."""
    moments = scores.agg(
        F.count("risk_score").alias("count"),
        exact_mean("risk_score").alias("mean"),
        F.stddev_samp("risk_score").alias("std"),
        F.min("risk_score").alias("min"),
        F.max("risk_score").alias("max"),
    )
    quartiles = exact_percentiles(scores, "risk_score", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return one_row(moments, quartiles).select("count", "mean", "std", "min", "q1", "median", "q3", "max")


def risk_score_quantiles_approx(scores: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Exact count/min/max/mean and quartiles from a bounded-memory sketch."""
    accuracy = max(100, int(10.0 / rank_error))
    qs = F.percentile_approx("risk_score", [0.25, 0.5, 0.75], accuracy)
    return scores.agg(
        F.count("risk_score").alias("count"),
        F.min("risk_score").alias("min"),
        qs.alias("_q"),
        F.max("risk_score").alias("max"),
        exact_mean("risk_score").alias("mean"),
    ).select(
        "count",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
        "mean",
    )
