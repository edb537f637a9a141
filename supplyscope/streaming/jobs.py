"""Streaming jobs: running supplier KPIs and validated order ingest.

Every job keeps its progress in a checkpoint next to its outputs. A restart
resumes from the last committed micro-batch; a replayed batch rewrites its
own output partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.functions import month_start, round_half_even
from supplyscope.operators.risk import delivery_moments, delivery_stats_from_moments
from supplyscope.operators.scope import closed_status
from supplyscope.operators.validation import domain_violations
from supplyscope.plans.publishing import apply_batch, published
from supplyscope.sources.schemas import REQUIRED, SCHEMAS
from supplyscope.streaming.tables import BatchLog, KeyedResult, read_stream

DECIMAL = "decimal(30,8)"


def _run(query_builder, checkpoint: str, name: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ running KPIs

def _keep_current(stats: DataFrame, key: str, out: str, name: str) -> DataFrame:
    """Run a streamed aggregate over what has arrived and return the latest row per key."""
    result = KeyedResult(stats.sparkSession, f"{out}/result", [key], stats.schema)
    _run(stats.writeStream.outputMode("update").foreachBatch(result.write), f"{out}/checkpoint", name)
    return result.read()


def delivery_stats_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-supplier delivery statistics kept current as orders arrive.

    State holds additive moments only (counts and integer sums), so the final
    table equals the batch report over the same rows, rounding included.
    """
    orders = read_stream(spark, source, "purchase_orders", max_files_per_trigger)
    moments = (
        orders.where(closed_status() & F.col("actual_delivery").isNotNull())
        .groupBy("supplier_id")
        .agg(*delivery_moments())
    )
    return _keep_current(delivery_stats_from_moments(moments), "supplier_id", out, "delivery_stats_stream")


def response_time_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-supplier mean response time over resolved communications, kept current."""
    comm = read_stream(spark, source, "communications", max_files_per_trigger)
    agg = (
        comm.where((F.col("resolved") == "Yes") & F.col("response_time_hours").isNotNull())
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("n_resolved"), F.avg(F.col("response_time_hours").cast(DECIMAL)).alias("_mean"))
    )
    mean = round_half_even(F.col("_mean").cast("double"), 2).alias("response_time_avg_hours")
    return _keep_current(agg.select("supplier_id", "n_resolved", mean), "supplier_id", out, "response_time_stream")


def monthly_order_volume_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly order count and value; late and back-dated orders update their month.

    No watermark: a month's state must accept orders however late they come,
    and the state is bounded by the number of calendar months.
    """
    orders = read_stream(spark, source, "purchase_orders", max_files_per_trigger)
    agg = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("po_count"), F.sum(F.col("total_value").cast(DECIMAL)).alias("_value"))
    )
    value = F.coalesce(F.col("_value").cast("double"), F.lit(0.0)).alias("total_value")
    return _keep_current(agg.select("month", "po_count", value), "month", out, "monthly_order_volume_stream").orderBy("month")


# ------------------------------------------------------------ alerts

def inspection_alerts_stream(
    spark: SparkSession,
    source: str,
    gr: DataFrame,
    po: DataFrame,
    out: str,
    above: float = 10.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per inspection with a defect rate over ``above``, as inspections arrive.

    Spark's streaming deduplication remembers the inspections that alerted.
    Each batch of alerts looks up its own receipts and orders only; what is
    not found stays NULL. Returns all alerts so far.
    """
    inspections = read_stream(spark, source, "quality_inspections", max_files_per_trigger)
    alerts = inspections.where(F.col("defect_rate_pct") > above).dropDuplicates(["inspection_id"])
    alerts = alerts.select("inspection_id", "receipt_id", "inspection_date", "defect_rate_pct")
    found = T.StructType([*alerts.schema, *(T.StructField(c, T.StringType()) for c in ("po_id", "warehouse_location", "supplier_id"))])
    log = BatchLog(spark, f"{out}/alerts", found)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        receipts = gr.join(batch.select("receipt_id"), "receipt_id", "left_semi")
        receipts = receipts.groupBy("receipt_id").agg(F.min(F.struct("po_id", "warehouse_location")).alias("r"))
        receipts = receipts.select("receipt_id", "r.*").persist()
        orders = po.join(receipts.select("po_id"), "po_id", "left_semi").groupBy("po_id").agg(F.min("supplier_id").alias("supplier_id"))
        log.write(batch.join(receipts, "receipt_id", "left").join(orders, "po_id", "left").select(*found.fieldNames()), batch_id)
        receipts.unpersist()
        batch.unpersist()

    _run(alerts.writeStream.foreachBatch(append), f"{out}/checkpoint", "inspection_alerts_stream")
    return log.read().drop("batch_id")


def supplier_defect_window_stream(
    spark: SparkSession,
    source: str,
    gr: DataFrame,
    po: DataFrame,
    out: str,
    above: float = 10.0,
    days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Suppliers whose mean defect rate over the last ``days`` days is above ``above``.

    One row for each supplier and day with inspections, where the mean over
    that day and the ones before it is too high. There is no watermark: an
    inspection counts in all its windows however late it arrives, and may add,
    change or withdraw alerts. What is kept are sums for each supplier and
    day, so a batch costs the same however many inspections came before.
    Copies of an inspection count once.
    """
    inspections = read_stream(spark, source, "quality_inspections", max_files_per_trigger)
    dated = inspections.where("inspection_date is not null and defect_rate_pct is not null").dropDuplicates(["inspection_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        orders = gr.join(batch.select("receipt_id"), "receipt_id", "left_semi").groupBy("receipt_id").agg(F.min("po_id").alias("po_id"))
        owners = po.join(orders.select("po_id"), "po_id", "left_semi").groupBy("po_id").agg(F.min("supplier_id").alias("supplier_id"))
        owned = batch.join(orders, "receipt_id").join(owners, "po_id").where("supplier_id is not null")
        new = owned.select("supplier_id", F.col("inspection_date").alias("day"), F.lit(1).cast("long").alias("n"), F.col("defect_rate_pct").cast(DECIMAL).alias("total"))

        def merge(known: DataFrame | None, base: str) -> None:
            rows = new if known is None else new.unionByName(known)
            sums = rows.groupBy("supplier_id", "day").agg(F.sum("n").alias("n"), F.sum("total").cast(DECIMAL).alias("total"))
            sums.write.parquet(f"{base}/daily")
            recent = Window.partitionBy("supplier_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
            n = F.sum("n").over(recent)
            rolling = spark.read.parquet(f"{base}/daily").select(
                "supplier_id", F.col("day").alias("window_end"), n.alias("n_inspections"), (F.sum("total").over(recent).cast("double") / n).alias("avg_defect_rate")
            )
            rolling.where(F.col("avg_defect_rate") > above).write.parquet(f"{base}/alerts")

        apply_batch(spark, f"{out}/windows", batch_id, merge, "daily")

    _run(dated.writeStream.foreachBatch(update), f"{out}/checkpoint", "supplier_defect_window_stream")
    return published(spark, f"{out}/windows", "alerts")


# ------------------------------------------------------------ ingest

def _reasons(parents: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` with the array of rule names they break (empty if valid)."""
    not_null = F.lit(False)
    for c in REQUIRED["purchase_orders"]:
        not_null = not_null | F.col(c).isNull()
    domain = F.lit(False)
    for bad in domain_violations("purchase_orders").values():
        domain = domain | bad
    checked = batch.join(parents, batch["supplier_id"] == parents["_parent"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(not_null, F.lit("not_null")),
            F.when(domain, F.lit("domain")),
            F.when(F.col("supplier_id").isNotNull() & F.col("_parent").isNull(), F.lit("foreign_key")),
        )
    )
    return checked.select(*SCHEMAS["purchase_orders"].fieldNames(), reasons.alias("reasons"))


def orders_stream_ingest(
    spark: SparkSession,
    source: str,
    suppliers: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate streamed orders; store valid first arrivals, quarantine the rest.

    Two streams over the same files, each with its own checkpoint:

    - the landing stream appends every row as it arrives;
    - the first-arrival stream keeps one row per po_id with Spark's streaming
      deduplication (per-key state in the JVM state store, so a batch costs
      the same however much was stored before), validates it, and appends it
      to the orders table or, with its reasons, to the quarantine.

    Repeats are then the landed rows minus the first arrivals, computed only
    for po_ids that landed more than once; they are rewritten as a whole, so
    a restart at any point ends with the same tables as one run. Returns
    (outcome, n_rows) over everything processed so far.
    """
    parents = suppliers.select(F.col("supplier_id").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    landing, stored, rejected, repeats = _ingest_logs(spark, out)

    raw = read_stream(spark, source, "purchase_orders", max_files_per_trigger)
    _run(raw.writeStream.foreachBatch(lambda b, i: landing.write(b, i)), f"{out}/checkpoint_landing", "orders_landing")

    src = read_stream(spark, source, "purchase_orders", max_files_per_trigger)
    firsts = src.where(F.col("po_id").isNull()).unionByName(
        src.where(F.col("po_id").isNotNull()).dropDuplicates(["po_id"])
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        routed = _reasons(parents, batch).persist()
        stored.write(routed.where(F.size("reasons") == 0).drop("reasons"), batch_id)
        rejected.write(routed.where(F.size("reasons") > 0), batch_id)
        routed.unpersist()

    _run(firsts.writeStream.foreachBatch(route), f"{out}/checkpoint_first", "orders_first_arrivals")

    cols = SCHEMAS["purchase_orders"].fieldNames()
    landed = landing.read().select(*cols)
    multi = landed.where(F.col("po_id").isNotNull()).groupBy("po_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Stored, so that Spark knows how few they are and sends them to the rows instead of shuffling all rows.
    multi.select("po_id").write.mode("overwrite").parquet(f"{out}/repeated_keys")
    multi = spark.read.schema("po_id string").parquet(f"{out}/repeated_keys")
    first_rows = stored.read().select(*cols).unionByName(rejected.read().select(*cols))
    extra = landed.join(multi, "po_id", "left_semi").select(*cols).exceptAll(
        first_rows.join(multi, "po_id", "left_semi").select(*cols)
    )
    flagged = _reasons(parents, extra).withColumn("reasons", F.array_append("reasons", F.lit("repeated")))
    flagged.write.mode("overwrite").parquet(repeats.path)
    return ingest_outcomes(spark, out)


def _ingest_logs(spark: SparkSession, out: str) -> tuple[BatchLog, BatchLog, BatchLog, BatchLog]:
    schema = SCHEMAS["purchase_orders"]
    with_reasons = T.StructType([*schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
    return (
        BatchLog(spark, f"{out}/landing", schema),
        BatchLog(spark, f"{out}/orders", schema),
        BatchLog(spark, f"{out}/quarantine", with_reasons),
        BatchLog(spark, f"{out}/repeats", with_reasons),
    )


def ingest_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """(outcome, n_rows): 'stored' plus one row per rejection reason."""
    _, stored, rejected, repeats = _ingest_logs(spark, out)
    n_stored = stored.read().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("stored").alias("outcome"), "n_rows")
    quarantined = rejected.read().select("reasons").unionByName(
        spark.read.schema(repeats.schema).parquet(repeats.path).select("reasons")
    )
    reasons = quarantined.select(F.explode("reasons").alias("outcome")).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    return n_stored.unionByName(reasons).where(F.col("n_rows") > 0)
