"""Which suppliers will probably be labelled High risk, learned from how earlier quarters turned out."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions import as_date, date_lit

#: What the model looks at: the quarter itself, and the supplier's mean so far.
_MEASURES = ("on_time_rate", "avg_defect_rate", "risk_score", "was_high")


def early_risk_warning(scores: DataFrame, out: str, quarter: dt.date, ahead: int = 2) -> DataFrame:
    """The probability that each supplier is labelled High in ``quarter``.

    ``scores`` has the rows of ``quarterly_risk_scores``. Only quarters at
    least ``ahead`` before the one to predict are used, as orders of later ones
    are still arriving. From them a logistic regression learns how a
    supplier's quarters up to one tell its label ``ahead`` quarters later.
    Where all known outcomes are alike, their share is the probability; without
    any it is NULL. ``actual_label`` is for comparison and never influences it.
    """
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    scores = scores.sparkSession.read.parquet(f"{out}/scores")
    target = date_lit(as_date(quarter))
    so_far = Window.partitionBy("supplier_id").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    earlier = scores.where(F.col("quarter") <= F.add_months(target, -3 * ahead)).withColumn("was_high", (F.col("risk_label") == "High").cast("double"))
    means = {f"mean_{c}": F.avg(c).over(so_far) for c in _MEASURES}
    rows = earlier.withColumns({**means, "orders": F.log1p("n_orders")})
    outcomes = earlier.select("supplier_id", F.add_months("quarter", -3 * ahead).alias("quarter"), F.col("was_high").alias("outcome"))
    known = rows.join(outcomes, ["supplier_id", "quarter"])

    latest = rows.groupBy("supplier_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "supplier_id"]), "quarter").alias("r"))
    latest = latest.select("supplier_id", "r.*")
    n, share = known.agg(F.count("*"), F.avg("outcome")).first()
    if n and 0 < share < 1:
        inputs = [*_MEASURES, *means, "orders"]
        steps = [VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(labelCol="outcome", regParam=0.01)]
        model = Pipeline(stages=steps).fit(known)
        model.write().overwrite().save(f"{out}/model")
        latest = model.transform(latest).withColumn("high_probability", vector_to_array("probability")[1])
    else:
        latest = latest.withColumn("high_probability", F.lit(share).cast("double"))
    actual = scores.where(F.col("quarter") == target).select("supplier_id", F.col("risk_label").alias("actual_label"))
    return latest.join(actual, "supplier_id", "left").select(
        "supplier_id", F.col("quarter").alias("last_quarter"), F.col("risk_label").alias("last_label"), "high_probability", "actual_label"
    )
