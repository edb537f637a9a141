"""Sourcing decisions: other suppliers of a material, and what a lapsed contract costs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions import date_lit, exact_sum
from supplyscope.operators.scope import closed_status, lead_time


def alternative_suppliers(scored: DataFrame, po: DataFrame, k: int = 3) -> DataFrame:
    """For each material of a high-risk supplier, the ``k`` least risky others that deliver it.

    ``scored`` has supplier_id, risk_score and risk_label of the suppliers that
    take part. A material nobody else delivers gives one row of rank 0.
    """
    scored = scored.select("supplier_id", "risk_score", "risk_label")
    delivered = po.where(closed_status() & F.col("material_name").isNotNull()).select("supplier_id", "material_name").distinct()
    offers = delivered.join(scored, "supplier_id")
    others = offers.where(F.col("risk_label").isin("Low", "Medium"))
    rank = F.row_number().over(Window.partitionBy("material_name").orderBy("risk_score", "supplier_id"))
    best = (
        others.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            "material_name",
            "rank",
            F.col("supplier_id").alias("alternative_id"),
            F.col("risk_score").alias("alternative_score"),
            F.col("risk_label").alias("alternative_label"),
        )
    )
    counts = others.groupBy("material_name").agg(F.count(F.lit(1)).alias("n_alternatives"))
    return (
        offers.where(F.col("risk_label") == "High")
        .select("supplier_id", "material_name")
        .join(best.join(counts, "material_name"), "material_name", "left")
        .select(
            "supplier_id",
            "material_name",
            F.coalesce("rank", F.lit(0)).alias("rank"),
            "alternative_id",
            "alternative_score",
            "alternative_label",
            F.coalesce("n_alternatives", F.lit(0)).cast("long").alias("n_alternatives"),
        )
    )


def contract_lapse_cost(
    ct: DataFrame,
    po: DataFrame,
    sup: DataFrame,
    as_of: _dt.date,
    days: int = 30,
    premiums: tuple[float, float] = (18.0, 22.0),
) -> DataFrame:
    """Extra yearly cost of each supplier whose contract ends soon, if bought on the spot market.

    ``premiums`` are the usual lowest and highest surcharge in percent of the
    last year's spend. A supplier is covered when another contract outlasts
    the period.
    """
    today, until = date_lit(as_of), date_lit(as_of + _dt.timedelta(days=days))
    ending = F.col("end_date").between(today, until)
    outlasting = (F.col("start_date") <= until) & (F.col("end_date") > until)
    contracts = (
        ct.where(F.col("supplier_id").isNotNull())
        .distinct()
        .groupBy("supplier_id")
        .agg(
            F.count_if(ending).alias("n_ending"),
            F.min(F.when(ending, F.col("end_date"))).alias("first_end"),
            F.coalesce(F.max(outlasting), F.lit(False)).alias("is_covered"),
        )
        .where("n_ending > 0")
    )
    last_year = (F.col("order_date") > F.date_sub(today, 365)) & (F.col("order_date") <= today)
    spend = (
        po.where(last_year & ~F.col("status").eqNullSafe("Cancelled"))
        .distinct()
        .groupBy("supplier_id")
        .agg(exact_sum("total_value").alias("spend"))
    )
    names = sup.groupBy("supplier_id").agg(F.min("name").alias("name"))
    annual = F.coalesce("spend", F.lit(0.0))
    low, high = (annual * F.lit(p) / F.lit(100.0) for p in premiums)
    return (
        contracts.join(names, "supplier_id", "left")
        .join(spend, "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "n_ending",
            "first_end",
            "is_covered",
            annual.alias("annual_spend"),
            low.alias("extra_cost_low"),
            high.alias("extra_cost_high"),
        )
    )


def safety_stock_plan(po: DataFrame, as_of: _dt.date, days: int = 365, factor: float = 1.645) -> DataFrame:
    """Safety stock and reorder point of each material and unit.

    Demand is what was ordered each day over the last ``days`` days, days
    without orders included; lead times are those of the same orders. The
    service ``factor`` of 1.645 covers 95 percent of all cases. Cancelled
    orders don't count, exact copies count once. Materials with fewer than two
    lead times have no spread to plan with and are left out.
    """
    end = date_lit(as_of)
    recent = (F.col("order_date") > F.date_sub(end, days)) & (F.col("order_date") <= end)
    kept = F.coalesce(F.col("status") != "Cancelled", F.lit(True))
    orders = po.where(recent & kept).distinct()
    lead = F.when(lead_time() > 0, lead_time().cast("double"))
    # Per day first: a common material is then at most `days` rows.
    daily = orders.groupBy("material_name", "unit", "order_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("q"), F.count(lead).alias("n"), F.sum(lead).alias("s"), F.sum(lead * lead).alias("ss")
    )
    total = daily.groupBy("material_name", "unit").agg(*[F.sum(c).alias(f"_{c}") for c in ("q", "n", "s", "ss")], F.sum(F.col("q") * F.col("q")).alias("_qq"))

    def spread(squares: str, sums: str, n) -> Column:
        return F.sqrt(F.greatest(F.col(squares) - F.col(sums) * F.col(sums) / n, F.lit(0.0)) / (n - 1))

    plan = total.where("_n >= 2").select(
        "material_name",
        "unit",
        (F.col("_q") / days).alias("daily_demand"),
        spread("_qq", "_q", F.lit(float(days))).alias("demand_sd"),
        (F.col("_s") / F.col("_n")).alias("lead_time"),
        spread("_ss", "_s", F.col("_n")).alias("lead_time_sd"),
    )
    demand, time = F.col("demand_sd") * F.col("demand_sd") * F.col("lead_time"), F.col("daily_demand") * F.col("lead_time_sd")
    plan = plan.withColumn("safety_stock", F.lit(factor) * F.sqrt(demand + time * time))
    return plan.withColumn("reorder_point", F.col("daily_demand") * F.col("lead_time") + F.col("safety_stock"))


def spend_cube(po: DataFrame, sup: DataFrame) -> DataFrame:
    """Spend by year, category and supplier country with all subtotals, and the largest supplier's share.

    ``dimensions`` names the columns a row is broken down by; the others are
    NULL there. Cancelled orders don't count, exact copies count once. Orders
    are first added up for each supplier, so subtotals are made of small rows.
    """
    orders = po.where(F.coalesce(F.col("status") != "Cancelled", F.lit(True))).distinct()
    value = F.coalesce(F.col("total_value"), F.lit(0.0)).cast("decimal(28,8)")
    base = orders.groupBy(F.year("order_date").alias("year"), "category", "supplier_id").agg(F.count("*").alias("n"), F.sum(value).alias("spend"))
    base = base.join(sup.groupBy("supplier_id").agg(F.min("country").alias("country")), "supplier_id", "left")

    # Each row takes part in eight subsets; a bit of `subset` says which dimensions are kept.
    names = ("year", "category", "country")
    kept = {name: F.col("subset").bitwiseAND(1 << k) != 0 for k, name in enumerate(names)}
    cells = base.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(7)))).withColumns({name: F.when(kept[name], F.col(name)) for name in names})
    cells = cells.groupBy("subset", *names, "supplier_id").agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"))
    top = F.min_by(F.struct("supplier_id", "spend"), F.struct(-F.col("spend"), "supplier_id")).alias("top")
    cube = cells.groupBy("subset", *names).agg(F.sum("n").alias("n_orders"), F.sum("spend").alias("total"), F.count("supplier_id").alias("n_suppliers"), top)
    label = F.concat_ws(",", *[F.when(kept[name], F.lit(name)) for name in names])
    share = F.when(F.col("total") > 0, 100 * F.col("top.spend").cast("double") / F.col("total").cast("double"))
    return cube.select(
        F.when(F.col("subset") == 0, "total").otherwise(label).alias("dimensions"),
        *names,
        "n_orders",
        F.col("total").cast("double").alias("spend"),
        "n_suppliers",
        F.col("top.supplier_id").alias("top_supplier_id"),
        share.alias("top_share_pct"),
    )
