"""Supplier risk kept up to date from newly arrived rows.

Every feature follows from sums for each supplier, so an increment only adds
its share to the stored sums. Sums over inspections, receipts and orders that
belong together need earlier rows as well, as a row may arrive before or after
those it refers to: new rows are joined with the stored keys of the other
tables, and pairs of two earlier rows are never formed again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions import clip, round_half_even, safe_ratio
from supplyscope.operators import risk
from supplyscope.operators.scope import delivered
from supplyscope.plans.publishing import publish, published, published_runs
from supplyscope.sources.schemas import SCHEMAS

#: What later increments need of each table's rows.
_KEPT = {
    "suppliers": ["supplier_id", "name", "category", "is_active"],
    "purchase_orders": ["po_id", "supplier_id", "quantity"],
    "goods_receipts": ["receipt_id", "po_id", "received_quantity"],
    "quality_inspections": ["receipt_id", "defect_rate_pct"],
}
#: Values are added up as decimals, so that their order does not matter.
_VALUE, _EXACT = "decimal(30,8)", "decimal(38,8)"
#: Sums for each supplier. Adding those of two sets of rows gives those of both.
_SUMS = {
    **dict.fromkeys(["n_orders", "n_on_time", "sla_breach_count", "n_lead", "sum_lead", "sum_lead_sq"], "long"),
    **{"n_fulfilled": "long", "sum_fulfilled": _EXACT, "n_defects": "long", "sum_defects": _EXACT},
    **{"n_answers": "long", "sum_hours": _EXACT, "n_active_contracts": "long"},
}


def _count_and_sum(rows: DataFrame, value: Column, count: str, total: str) -> DataFrame:
    return rows.groupBy("supplier_id").agg(F.count(value).alias(count), F.sum(value.cast(_VALUE)).alias(total))


def _mean(total: str, count: str) -> Column:
    """The quotient to 18 places, so that a mean between two hundredths rounds as in a full computation."""
    exact = F.try_divide(F.col(total).cast("decimal(28,8)"), F.col(count).cast("decimal(12,0)"))
    return round_half_even(exact.cast("double"), 2)


def _added(parts: list[DataFrame]) -> DataFrame:
    """One row for each supplier with the sums of all parts; a part may lack some of them."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("supplier_id is not null")
    return rows.groupBy("supplier_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in _SUMS.items()])


def _changes(new: Mapping[str, DataFrame], old: Mapping[str, DataFrame]) -> list[DataFrame]:
    """What new rows add to the sums over receipts and inspections, given the rows before them."""
    orders, receipts, inspections = "purchase_orders", "goods_receipts", "quality_inspections"
    pairs = risk.receipt_orders(old[receipts].unionByName(new[receipts]), new[orders])
    pairs = pairs.unionByName(risk.receipt_orders(new[receipts], old[orders]))
    share = clip(safe_ratio(F.col("received_quantity") * F.lit(100.0), F.col("quantity")), 0.0, 100.0)
    inspected = pairs.join(old[inspections].unionByName(new[inspections]), "receipt_id")
    known = new[inspections].join(old[receipts], "receipt_id").join(old[orders], "po_id")
    defects = inspected.select("supplier_id", "defect_rate_pct").unionByName(known.select("supplier_id", "defect_rate_pct"))
    return [
        _count_and_sum(pairs, share, "n_fulfilled", "sum_fulfilled"),
        _count_and_sum(defects, F.col("defect_rate_pct"), "n_defects", "sum_defects"),
    ]


def features_from_sums(suppliers: DataFrame, sums: DataFrame) -> DataFrame:
    """The risk features of every active supplier, from its sums."""
    stats = risk.delivery_stats_from_moments(sums, ["supplier_id", *[c for c in _SUMS if c != "sla_breach_count"]])
    features = stats.select(
        "supplier_id",
        "on_time_rate",
        "avg_lead_time_days",
        F.when(F.col("n_orders") > 0, F.col("lead_time_variance")).alias("lead_time_variance"),
        "sla_breach_count",
        _mean("sum_defects", "n_defects").alias("avg_defect_rate"),
        _mean("sum_hours", "n_answers").alias("response_time_avg_hours"),
        _mean("sum_fulfilled", "n_fulfilled").alias("po_fulfillment_rate"),
        (F.col("n_active_contracts") > 0).cast("int").alias("contract_compliance"),
    )
    active = risk.active_suppliers(suppliers).select("supplier_id", "name", "category")
    return risk.with_defaults(active.join(features, "supplier_id", "left"))


def take_in(spark: SparkSession, increment: str, rows: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Add newly arrived rows to the suppliers' risk table in ``target``, and return that table.

    ``rows`` holds the new rows of each table; a table may be left out. The
    result has one row for each active supplier, with its features, risk_score
    and risk_label, and equals a full computation over all rows taken in so
    far. Repeated rows count each time, also over several increments. An
    ``increment`` is known by its name: one that was published before changes
    nothing, and one that stopped halfway can be taken in again. Only one
    increment may be taken in at a time.
    """
    name = hashlib.sha1(increment.encode()).hexdigest()
    before = published_runs(spark, target)
    if any(run.startswith(name) for run in before):
        return published(spark, target, "supplier_risk")
    run = f"{name}-{uuid.uuid4().hex}"
    rows = {t: rows[t] if t in rows else spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}

    new, old = {}, {}
    for table, columns in _KEPT.items():
        kept = rows[table].select(*columns, F.lit(run).alias("run"))
        kept.write.mode("append").partitionBy("run").parquet(f"{target}/rows/{table}")
        # Rows of runs that stopped halfway stay in the folder, but are never read.
        stored = spark.read.schema(kept.schema).parquet(f"{target}/rows/{table}")
        new[table], old[table] = stored.where(F.col("run") == run).drop("run"), stored.where(F.col("run").isin(before)).drop("run")

    answered = rows["communications"].where("resolved = 'Yes'")
    active = F.count_if(F.col("renewal_status") == "Active").alias("n_active_contracts")
    parts = [
        delivered(rows["purchase_orders"]).groupBy("supplier_id").agg(*risk.delivery_moments()),
        _count_and_sum(answered, F.col("response_time_hours"), "n_answers", "sum_hours"),
        rows["contracts"].groupBy("supplier_id").agg(active),
        *_changes(new, old),
    ]
    if before:
        parts.append(published(spark, target, "sums"))
    _added(parts).write.parquet(f"{target}/runs/{run}/sums")

    sums = spark.read.parquet(f"{target}/runs/{run}/sums")
    features = features_from_sums(old["suppliers"].unionByName(new["suppliers"]), sums)
    risk.scored_features(features).write.parquet(f"{target}/runs/{run}/supplier_risk")
    publish(spark, target, run)
    return published(spark, target, "supplier_risk")
