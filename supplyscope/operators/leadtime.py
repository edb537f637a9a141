"""Delivery lead-time analytics: monthly series, spread, distribution, history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions import month_start, round_half_even, sample_stddev_int
from supplyscope.operators.common import exact_percentiles, one_row, supplier_names
from supplyscope.operators.scope import CLOSED, completed, date_window, lead_time, positive_lead
from supplyscope.sources.schemas import CATEGORIES

SupplierSelection = DataFrame | Iterable[str] | None


def _select_suppliers(df: DataFrame, supplier_ids: SupplierSelection) -> DataFrame:
    """Keep rows of the chosen suppliers, given as a frame of ids or a list; None keeps all."""
    if supplier_ids is None:
        return df.where(F.col("supplier_id").isNotNull())
    if isinstance(supplier_ids, DataFrame):
        return df.join(supplier_ids.select("supplier_id").distinct(), "supplier_id", "left_semi")
    ids = list(supplier_ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col("supplier_id").isin(ids))


def monthly_lead_time(
    po: DataFrame, sup: DataFrame, supplier_ids: SupplierSelection = None, start=None, end=None
) -> DataFrame:
    """Mean lead time per chosen supplier and order month (no gap filling)."""
    orders = _select_suppliers(positive_lead(po.where(date_window("order_date", start, end))), supplier_ids)
    return (
        orders.groupBy("supplier_id", month_start("order_date").alias("month"))
        .agg(F.avg(lead_time()).alias("lead_time"))
        .join(supplier_names(sup), "supplier_id", "left")
        .select("supplier_id", F.coalesce("name", "supplier_id").alias("name"), "month", "lead_time")
        .orderBy("supplier_id", "month")
    )


def lead_time_volatility(
    po: DataFrame, sup: DataFrame, start=None, end=None, category: str | None = None, limit_days: float = 7.0
) -> DataFrame:
    """Suppliers by lead-time standard deviation, flagged above ``limit_days``.

    With a category, orders of that category are used when there are any and
    all orders otherwise; either way only suppliers of that category remain.
    The fallback is decided inside the plan by a one-row count, not on the
    Spark driver.
    """
    orders = positive_lead(po.where(date_window("order_date", start, end)))
    if category not in (None, "All"):
        in_cat = F.col("category") == F.lit(category)
        has_cat = orders.agg(F.count_if(in_cat).alias("_n_cat"))
        orders = one_row(orders, has_cat).where(in_cat | (F.col("_n_cat") == 0)).drop("_n_cat")
    spread = (
        orders.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("_n"), sample_stddev_int(lead_time()).alias("_sd"))
        .where(F.col("_n") >= 2)
    )
    if category not in (None, "All"):
        spread = spread.join(sup.where(F.col("category") == F.lit(category)), "supplier_id", "left_semi")
    return (
        spread.join(supplier_names(sup), "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            round_half_even("_sd", 1).alias("lt_variance"),
            (F.col("_sd") > F.lit(float(limit_days))).alias("unpredictable"),
        )
        .orderBy(F.col("lt_variance").desc(), F.col("supplier_id").asc())
    )


def _category_leads(po: DataFrame, start=None, end=None) -> DataFrame:
    return (
        positive_lead(po.where(date_window("order_date", start, end)))
        .where(F.col("category").isin(*CATEGORIES))
        .select("category", lead_time().alias("lead"))
    )


def lead_time_distribution(po: DataFrame, start=None, end=None) -> DataFrame:
    """Box-plot statistics of lead time per canonical category.

    Quartiles are exact. Everything is computed from the (category, lead,
    count) histogram, whose size is bounded by the range of day counts, so
    no task ever holds a category's rows.
    """
    leads = _category_leads(po, start, end)
    q = exact_percentiles(leads, "lead", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ("category",))
    hist = leads.groupBy("category", "lead").agg(F.count(F.lit(1)).alias("_c"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    lead = F.col("lead").cast("double")
    whiskers = (
        hist.join(q, "category")
        .groupBy("category")
        .agg(
            F.min(F.when(lead >= lo_fence, lead)).alias("lower_whisker"),
            F.max(F.when(lead <= hi_fence, lead)).alias("upper_whisker"),
            F.sum(F.when((lead < lo_fence) | (lead > hi_fence), F.col("_c")).otherwise(0)).alias("n_outliers"),
        )
    )
    return (
        q.join(whiskers, "category")
        .select(
            "category",
            F.col("n").cast("long").alias("n"),
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            F.col("n_outliers").cast("long").alias("n_outliers"),
        )
        .orderBy("category")
    )


def lead_time_quantiles_approx(po: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per-category quartiles from a bounded-memory quantile sketch.

    ``percentile_approx`` returns actual values whose rank is within
    ``n / accuracy`` of the target; accuracy is chosen ten times finer than
    the stated ``rank_error``.
    """
    accuracy = max(100, int(10.0 / rank_error))
    qs = F.percentile_approx("lead", [0.25, 0.5, 0.75], accuracy)
    return (
        _category_leads(po)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "category",
            "n",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
        .orderBy("category")
    )


def supplier_history(po: DataFrame) -> DataFrame:
    """Historical mean lead time, completed count and share with status Delayed."""
    return (
        completed(po)
        .groupBy("supplier_id")
        .agg(
            F.avg(lead_time()).alias("historical_avg_lead_time"),
            F.count(F.lit(1)).alias("total_pos"),
            F.count_if(F.col("status") == CLOSED[1]).alias("delayed_count"),
        )
        .withColumn(
            "historical_delay_rate",
            F.lit(100.0) * F.col("delayed_count").cast("double") / F.col("total_pos").cast("double"),
        )
    )


def monthly_observed(po: DataFrame) -> DataFrame:
    """Mean lead time of completed orders per supplier and order month."""
    return completed(po).groupBy("supplier_id", month_start("order_date").alias("month")).agg(
        F.avg(lead_time()).alias("lead_time")
    )


def monthly_series_filled(po: DataFrame, min_months: int = 12, observed: DataFrame | None = None) -> DataFrame:
    """Gap-filled monthly series of suppliers with at least ``min_months`` observed months.

    Missing months between a supplier's first and last month are filled on
    the straight line between the neighbouring observed months. Windows are
    partitioned by supplier over month rows, whose count is bounded by the
    calendar span, not by the number of orders.
    """
    obs = observed if observed is not None else monthly_observed(po)
    spans = (
        obs.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("month").alias("_lo"), F.max("month").alias("_hi"))
        .where(F.col("_n") >= int(min_months))
    )
    grid = spans.select(
        "supplier_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    s = grid.join(obs, ["supplier_id", "month"], "left").withColumn(
        "_idx", F.months_between("month", F.lit("1900-01-01").cast("date")).cast("int")
    )
    s = s.withColumn("_obs_idx", F.when(F.col("lead_time").isNotNull(), F.col("_idx")))
    before = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    s = (
        s.withColumn("_pv", F.last("lead_time", ignorenulls=True).over(before))
        .withColumn("_pi", F.last("_obs_idx", ignorenulls=True).over(before))
        .withColumn("_nv", F.first("lead_time", ignorenulls=True).over(after))
        .withColumn("_ni", F.first("_obs_idx", ignorenulls=True).over(after))
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_idx") - F.col("_pi")).cast("double") / (
        F.col("_ni") - F.col("_pi")
    ).cast("double")
    return s.select(
        "supplier_id",
        "month",
        F.coalesce(F.col("lead_time"), interp).alias("lead_time"),
        F.col("lead_time").isNull().alias("is_filled"),
    )


def forecast_with_history(
    po: DataFrame, sup: DataFrame, forecasts: DataFrame, supplier_ids: SupplierSelection
) -> DataFrame:
    """Observed monthly lead times followed by forecast months and their bounds."""
    history = monthly_lead_time(po, sup, supplier_ids).select(
        "supplier_id",
        "name",
        "month",
        F.lit("history").alias("kind"),
        F.col("lead_time").alias("value"),
        F.lit(None).cast("double").alias("lower_95"),
        F.lit(None).cast("double").alias("upper_95"),
    )
    fc = _select_suppliers(forecasts, supplier_ids).join(supplier_names(sup), "supplier_id", "left")
    ahead = fc.select(
        "supplier_id",
        F.coalesce("name", "supplier_id").alias("name"),
        "month",
        F.lit("forecast").alias("kind"),
        F.col("predicted_lead_time_days").alias("value"),
        "lower_95",
        "upper_95",
    )
    return (
        history.unionByName(ahead)
        .where(F.col("month").isNotNull())
        .orderBy("supplier_id", F.when(F.col("kind") == "history", 0).otherwise(1), "month")
    )
