"""Resolve supplier requests (id, or name and category, or name) to one supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def supplier_lookup(requests: DataFrame, sup: DataFrame) -> DataFrame:
    """First rule that finds a supplier wins: exact id, then the smallest id with
    the same name and category, then the smallest id with the same name.

    ``requests`` has request_id and optional supplier_id, name, category. The
    lookups are aggregated to one row per name (and category) first, so a name
    shared by many suppliers never multiplies the requests.
    """
    ids = sup.select(F.col("supplier_id").alias("_by_id")).where(F.col("_by_id").isNotNull()).distinct()
    by_name_cat = (
        sup.where(F.col("name").isNotNull() & F.col("category").isNotNull())
        .groupBy(F.col("name").alias("_n"), F.col("category").alias("_c"))
        .agg(F.min("supplier_id").alias("_by_name_cat"))
    )
    by_name = sup.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("_n2")).agg(
        F.min("supplier_id").alias("_by_name")
    )
    r = requests.select("request_id", "supplier_id", "name", "category")
    resolved = (
        r.join(ids, r["supplier_id"] == ids["_by_id"], "left")
        .join(by_name_cat, (r["name"] == F.col("_n")) & (r["category"] == F.col("_c")), "left")
        .join(by_name, r["name"] == F.col("_n2"), "left")
        .select("request_id", F.coalesce("_by_id", "_by_name_cat", "_by_name").alias("supplier_id"))
    )
    names = sup.select(F.col("supplier_id").alias("_sid"), F.col("name").alias("_stored"))
    return resolved.join(names, resolved["supplier_id"] == names["_sid"], "left").select(
        "request_id",
        "supplier_id",
        F.when(F.col("supplier_id").isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat(F.col("supplier_id"), F.lit(" — "), F.coalesce(F.col("_stored"), F.lit(""))))
        .alias("label"),
    )
