"""Supplier communications and contract reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions import as_date, date_lit, days_between, exact_mean, pct, round_half_even
from supplyscope.operators.common import supplier_names, top_k, with_share
from supplyscope.operators.scope import closed_status, date_window, lead_time

AS_OF = _dt.date(2026, 4, 9)


def filter_communications(comm: DataFrame, start=None, end=None, resolved_only: bool = False) -> DataFrame:
    """Communications with start <= comm_date <= end; optionally only resolved exactly 'Yes'."""
    out = comm.where(date_window("comm_date", start, end))
    return out.where(F.col("resolved") == "Yes") if resolved_only else out


def resolved_in_window(comm: DataFrame, start=None, end=None) -> DataFrame:
    return filter_communications(comm, start, end, resolved_only=True)


def slowest_responders(
    comm: DataFrame, sup: DataFrame, start=None, end=None, k: int = 10, sla_hours: float = 24.0
) -> DataFrame:
    """The k suppliers with the highest mean response time over resolved rows."""
    means = (
        resolved_in_window(comm, start, end)
        .where(F.col("response_time_hours").isNotNull())
        .groupBy("supplier_id")
        .agg(exact_mean("response_time_hours").alias("_mean"))
    )
    slow = top_k(means, k, F.col("_mean").desc(), F.col("supplier_id").asc())
    return (
        slow.join(supplier_names(sup), "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            round_half_even("_mean", 1).alias("response_time_hours"),
            (F.col("_mean") > F.lit(float(sla_hours))).alias("over_sla"),
        )
        .orderBy("response_time_hours", "supplier_id")
    )


def response_sla(comm: DataFrame, start=None, end=None, hours: float = 24.0, target: float = 90.0) -> DataFrame:
    """Share of resolved rows answered within ``hours``; NULL hours count as missed."""
    agg = resolved_in_window(comm, start, end).agg(
        F.count_if(F.col("response_time_hours") <= F.lit(float(hours))).alias("_ok"),
        F.count(F.lit(1)).alias("n_resolved"),
    )
    sla = F.coalesce(round_half_even(pct(F.col("_ok"), F.col("n_resolved")), 1), F.lit(0.0))
    return agg.select(sla.alias("sla_pct"), "n_resolved").select(
        "sla_pct", (F.col("sla_pct") - F.lit(float(target))).alias("delta"), "n_resolved"
    )


def channel_mix(comm: DataFrame, start=None, end=None) -> DataFrame:
    counts = (
        comm.where(date_window("comm_date", start, end) & F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_share(counts).select("channel", "n", "pct")


def contract_timeline(ct: DataFrame, sup: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every contract with both dates, by end date, flagged when ending within 30 days."""
    days = days_between("end_date", date_lit(as_date(as_of)))
    return (
        ct.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .join(supplier_names(sup), "supplier_id", "left")
        .select(
            "contract_id",
            "name",
            "start_date",
            "end_date",
            "renewal_status",
            days.alias("days_to_expiry"),
            ((days > 0) & (days <= 30)).alias("expiring_soon"),
        )
        .orderBy("end_date", "contract_id")
    )


def rupees(value: str = "value_inr"):
    """'₹' and the value rounded to a whole number with comma thousands separators."""
    v = F.col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("₹"), F.format_number(v, 0)))


def expiring_contracts(
    ct: DataFrame, sup: DataFrame, as_of=AS_OF, days: int = 90, urgent_days: int = 30
) -> DataFrame:
    as_of_c = date_lit(as_date(as_of))
    left = days_between("end_date", as_of_c)
    return (
        ct.where(F.col("end_date").between(as_of_c, F.date_add(as_of_c, int(days))))
        .join(supplier_names(sup), "supplier_id", "left")
        .select(
            "contract_id",
            "name",
            "value_inr",
            rupees("value_inr").alias("value_text"),
            "end_date",
            "sla_lead_time_days",
            "renewal_status",
            left.alias("days_left"),
            (left <= int(urgent_days)).alias("urgent"),
        )
        .orderBy("days_left", "contract_id")
    )


def renewal_status_mix(ct: DataFrame) -> DataFrame:
    return ct.where(F.col("renewal_status").isNotNull()).groupBy("renewal_status").agg(F.count(F.lit(1)).alias("n"))



def unresolved_communications(comm: DataFrame, as_of=AS_OF, hours: float = 48.0) -> DataFrame:
    """Per supplier, communications not resolved (resolved not exactly 'Yes') and
    how many of them are older than ``hours`` on the as-of date.

    Unresolved rows carry no response time, so age is measured from comm_date.
    """
    as_of_c = date_lit(as_date(as_of))
    age_hours = days_between(as_of_c, "comm_date") * F.lit(24)
    return (
        comm.where(~F.col("resolved").eqNullSafe(F.lit("Yes")))
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("n_unresolved"),
            F.count_if(age_hours > F.lit(float(hours))).alias("n_unresolved_over_limit"),
            F.min("comm_date").alias("oldest_comm_date"),
        )
        .orderBy("supplier_id")
    )


def supplier_sla_compliance(po: DataFrame, ct: DataFrame) -> DataFrame:
    """Per supplier, completed orders measured against the lead-time SLA of the
    contract in force on the order date (the strictest one when terms overlap).

    Orders are first reduced to (supplier, order date, lead time, count), so
    the interval join to contracts touches one row per distinct day and lead
    time rather than every order, and repeated rows still count each time.
    """
    lead = days_between("actual_delivery", "order_date")
    orders = (
        po.where(F.col("status").isin("Delivered", "Delayed") & F.col("actual_delivery").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("supplier_id", "order_date", lead.alias("lead"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    terms = ct.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("sla_lead_time_days").isNotNull()
    ).select(F.col("supplier_id").alias("_sid"), "start_date", "end_date", "sla_lead_time_days")
    covered = orders.join(
        terms,
        (orders["supplier_id"] == terms["_sid"])
        & (orders["order_date"] >= terms["start_date"])
        & (orders["order_date"] <= terms["end_date"]),
    )
    strictest = covered.groupBy("supplier_id", "order_date", "lead", "_n").agg(F.min("sla_lead_time_days").alias("_sla"))
    return (
        strictest.groupBy("supplier_id")
        .agg(
            F.sum("_n").alias("n_orders_under_sla"),
            F.sum(F.when(F.col("lead") <= F.col("_sla"), F.col("_n")).otherwise(0)).alias("n_within_sla"),
        )
        .select(
            "supplier_id",
            F.col("n_orders_under_sla").cast("long").alias("n_orders_under_sla"),
            F.col("n_within_sla").cast("long").alias("n_within_sla"),
            pct(F.col("n_within_sla"), F.col("n_orders_under_sla")).alias("sla_compliance_pct"),
        )
        .orderBy("supplier_id")
    )


def supplier_defect_limit_compliance(qi: DataFrame, gr: DataFrame, po: DataFrame, ct: DataFrame) -> DataFrame:
    """Per supplier, inspections measured against the defect limit of the contract
    in force on the order date (the strictest one when terms overlap).

    Inspections are traced receipt -> order (every match counts) and reduced
    to (supplier, order date, defect rate, count) before the interval join.
    """
    traced = (
        qi.where(F.col("defect_rate_pct").isNotNull())
        .select("receipt_id", "defect_rate_pct")
        .join(gr.select("receipt_id", "po_id"), "receipt_id")
        .join(po.where(F.col("order_date").isNotNull()).select("po_id", "supplier_id", "order_date"), "po_id")
        .groupBy("supplier_id", "order_date", "defect_rate_pct")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    terms = ct.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & F.col("sla_defect_limit_pct").isNotNull()
    ).select(F.col("supplier_id").alias("_sid"), "start_date", "end_date", "sla_defect_limit_pct")
    covered = traced.join(
        terms,
        (traced["supplier_id"] == terms["_sid"])
        & (traced["order_date"] >= terms["start_date"])
        & (traced["order_date"] <= terms["end_date"]),
    )
    strictest = covered.groupBy("supplier_id", "order_date", "defect_rate_pct", "_n").agg(
        F.min("sla_defect_limit_pct").alias("_limit")
    )
    return (
        strictest.groupBy("supplier_id")
        .agg(
            F.sum("_n").alias("n_inspections_under_limit"),
            F.sum(F.when(F.col("defect_rate_pct") <= F.col("_limit"), F.col("_n")).otherwise(0)).alias("n_within_limit"),
        )
        .select(
            "supplier_id",
            F.col("n_inspections_under_limit").cast("long").alias("n_inspections_under_limit"),
            F.col("n_within_limit").cast("long").alias("n_within_limit"),
            pct(F.col("n_within_limit"), F.col("n_inspections_under_limit")).alias("defect_compliance_pct"),
        )
        .orderBy("supplier_id")
    )


def late_delivery_messages(comm: DataFrame, po: DataFrame) -> DataFrame:
    """Each message with its supplier's latest late delivery up to that day, if any.

    Of several late deliveries on one day the one with the longest delay
    counts, then the smaller po_id. Both sides are first reduced to one row per
    supplier and day, so even a supplier with a third of all orders and
    messages is a few years of days when they are put in order.
    """
    late = po.where(F.col("actual_delivery") > F.col("expected_delivery"))
    delay = days_between("actual_delivery", "expected_delivery")
    worst = F.min_by(F.struct("po_id", "actual_delivery", delay.alias("delay_days")), F.struct(-delay, "po_id"))
    deliveries = late.groupBy("supplier_id", F.col("actual_delivery").alias("day")).agg(worst.alias("delivery"))

    messages = comm.select("comm_id", "supplier_id", "comm_date").distinct()
    days = messages.where("comm_date is not null").select("supplier_id", F.col("comm_date").alias("day"), F.lit(True).alias("asked")).distinct()
    # Rows of one day are peers, so a delivery counts for the messages of its day.
    so_far = Window.partitionBy("supplier_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = deliveries.unionByName(days, allowMissingColumns=True)
    linked = timeline.withColumn("delivery", F.last("delivery", ignorenulls=True).over(so_far)).where("asked")
    linked = linked.select("supplier_id", F.col("day").alias("comm_date"), "delivery.*")
    return messages.join(linked, ["supplier_id", "comm_date"], "left").select(
        "comm_id", "supplier_id", "comm_date", "po_id", "actual_delivery", "delay_days", days_between("comm_date", "actual_delivery").alias("days_since")
    )


def contract_delay_penalties(po: DataFrame, ct: DataFrame) -> DataFrame:
    """What suppliers owe for orders delivered later than the contract in force allows.

    A clause sets a rate if it names a percentage and then a day or week of
    delay. An order covered by several such contracts pays the highest
    penalty, which is not capped.
    """
    clause = F.lower("penalty_clause")
    parts = r"(?s)(\d+(?:\.\d+)?)%.*?per (day|week) of delay"
    daily = F.regexp_extract(clause, parts, 1).try_cast("double") / F.when(F.regexp_extract(clause, parts, 2) == "week", 7.0).otherwise(1.0)
    terms = ct.where("sla_lead_time_days is not null").select(
        "supplier_id", "contract_id", "start_date", "end_date", "sla_lead_time_days", daily.alias("_daily")
    )
    terms = terms.where("_daily is not null").distinct()
    done = po.where(closed_status() & F.col("order_date").isNotNull() & F.col("actual_delivery").isNotNull())
    done = done.select("po_id", "supplier_id", "order_date", "quantity", "unit_price", lead_time().alias("_lead")).distinct()
    covered = done.join(terms, "supplier_id").where("order_date between start_date and end_date and _lead > sla_lead_time_days")
    over = F.col("_lead") - F.col("sla_lead_time_days")
    claims = covered.withColumns({"days_over": over, "penalty_pct": over * F.col("_daily")}).where("penalty_pct > 0")
    claim = F.struct("contract_id", "days_over", "penalty_pct", "supplier_id", (F.col("penalty_pct") / 100 * F.col("quantity") * F.col("unit_price")).alias("penalty"))
    best = claims.groupBy("po_id").agg(F.min_by(claim, F.struct(-F.col("penalty_pct"), "contract_id")).alias("c"))
    return best.select("po_id", "c.supplier_id", "c.contract_id", "c.days_over", "c.penalty_pct", "c.penalty")
