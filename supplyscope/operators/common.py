"""Small relational building blocks shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from supplyscope.functions import pct
from supplyscope.workspace import shared_root


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine global aggregates (each exactly one row) side by side.

    Joined on a constant key, so the plan is a broadcast of single rows.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(F.broadcast(f), "_one")
    return out.drop("_one")


def with_share(counts: DataFrame, n_col: str = "n", out_col: str = "pct") -> DataFrame:
    """Add 100 * n / sum(n) to an aggregated frame.

    The total is a one-row global aggregate joined back, so no single-partition
    window is needed however many groups there are.
    """
    total = counts.agg(F.sum(n_col).alias("_total"))
    return one_row(counts, total).withColumn(out_col, pct(F.col(n_col), F.col("_total"))).drop("_total")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def supplier_names(sup: DataFrame) -> DataFrame:
    return sup.select("supplier_id", "name")


def exact_percentiles(
    df: DataFrame, value: str, probs: dict[str, float], group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Exact percentiles with linear interpolation at position p * (n - 1).

    Works on the value histogram (group, value, count) rather than on the
    rows, so memory depends on the number of distinct values per group, not
    on the number of rows. Day counts and 2-place scores have few distinct
    values, which is what makes this exact and still scalable.
    """
    g = list(group_cols) or ["_g"]
    base = df if group_cols else df.withColumn("_g", F.lit(0))
    hist = base.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    hist = hist.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.first("_n").alias("n")]
    last_rank = F.col("_cum") - F.lit(1)
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(last_rank >= lo, F.col(value))).alias(f"_{name}_lo"),
            F.min(F.when(last_rank >= hi, F.col(value))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_frac"),
        ]
    out = hist.groupBy(*g).agg(*aggs)
    for name in probs:
        lo_v, hi_v, frac = (F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_frac"))
        out = out.withColumn(name, lo_v + frac * (hi_v - lo_v))
    out = out.drop(*[c for c in out.columns if c.startswith("_") and c != "_g"])
    return out.drop("_g") if not group_cols else out


def dense_codes(values: DataFrame, col: str, code: str = "code") -> DataFrame:
    """Zero-based rank of each distinct ``col`` value in ascending order.

    Distributed: values are range-partitioned and sorted within partitions,
    so a value's rank is its position in its partition plus the number of
    values in all earlier partitions. Only the per-partition counts (one row
    per partition) are ordered globally; nothing passes through one task or
    the Spark driver. The ranged values are checkpointed so both uses see the
    same partitioning.
    """
    spark = values.sparkSession
    shared_root(spark)
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    n_parts = max(spark.sparkContext.defaultParallelism, 1)
    ranged = (
        distinct.repartitionByRange(n_parts, col)
        .sortWithinPartitions(col)
        .select(col, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned window is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_pid").select(col, (F.col("_offset") + local).cast("int").alias(code))
