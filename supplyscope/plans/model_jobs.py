"""Model workflows: lead-time regression, risk classification, forecasting, anomalies.

Each workflow writes its tables and fitted models under ``out`` and returns
DataFrames read back from storage. Feature tables are written once and
re-read before fitting, which cuts the lineage that iterative MLlib fits
would otherwise recompute, and survives a lost executor.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.models import classification, forecast, regression
from supplyscope.models.features import (
    RECEIPT_FEATURES,
    category_levels,
    lead_time_feature_table,
    receipt_features,
    supplier_encoding,
)
from supplyscope.models.isolation_forest import Forest, fit_isolation_forest, score_rows
from supplyscope.models.lead_time_model import save_lead_time_model
from supplyscope.models.splits import split_by_key, split_stratified
from supplyscope.functions import round_half_even
from supplyscope.operators import leadtime, portfolio, risk
from supplyscope.operators.scope import completed

Tables = Mapping[str, DataFrame]


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ lead time

@dataclass
class LeadTimeRun:
    metrics: DataFrame
    linear_predictions: DataFrame
    forest_predictions: DataFrame
    importances: DataFrame
    features: DataFrame
    model_path: str


def lead_time_model_training(
    spark: SparkSession,
    tables: Tables,
    out: str,
    trees: int = 300,
    depth: int = 12,
    min_leaf: int = 2,
    seed: int = 42,
    test_fraction: float = 0.2,
) -> LeadTimeRun:
    """Fit least squares and a random forest of actual lead time; report held-out error."""
    po = tables["purchase_orders"]
    cats = category_levels(completed(po))
    suppliers = _materialise(spark, supplier_encoding(po), f"{out}/suppliers")
    table = lead_time_feature_table(po, cats, suppliers)
    feats = _materialise(spark, split_by_key(table, "po_id", test_fraction, seed), f"{out}/features")
    train, test = feats.where(~F.col("is_test")), feats.where(F.col("is_test"))

    linear = regression.fit(regression.linear_estimator(), train)
    linear.write().overwrite().save(f"{out}/models/linear")
    forest = regression.fit(regression.forest_estimator(trees, depth, min_leaf, seed), train)
    model_path = f"{out}/models/lead_time"
    save_lead_time_model(forest, train, suppliers, cats, model_path)

    lin_pred = _materialise(spark, regression.predict(linear, test), f"{out}/predictions/linear")
    rf_pred = _materialise(spark, regression.predict(forest, test), f"{out}/predictions/forest")
    importances = spark.createDataFrame(
        regression.feature_importance(forest, cats), "feature string, importance double"
    ).orderBy("importance", "feature")
    importances = _materialise(spark, importances, f"{out}/feature_importance").orderBy("importance", "feature")

    sizes = feats.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    rows = []
    for name, pred in (("linear", lin_pred), ("forest", rf_pred)):
        rows.append(regression.regression_metrics(pred).drop("n").withColumn("model", F.lit(name)))
    metrics = (
        rows[0]
        .unionByName(rows[1])
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(sizes.withColumn("_one", F.lit(1))), "_one")
        .select(
            "model",
            "rmse",
            "mae",
            "r_squared",
            "n_train",
            "n_test",
            (F.col("n_train") + F.col("n_test")).alias("n_rows"),
        )
    )
    metrics = _materialise(spark, metrics, f"{out}/metrics")
    return LeadTimeRun(metrics, lin_pred, rf_pred, importances, feats, model_path)


# ------------------------------------------------------------------ risk

@dataclass
class RiskRun:
    scores: DataFrame
    predictions: DataFrame
    confusion: DataFrame
    metrics: DataFrame
    model_path: str


def supplier_risk_scoring(
    spark: SparkSession,
    tables: Tables,
    out: str,
    high_breaches: int = 5,
    low_breaches: int = 1,
    trees: int = 200,
    seed: int = 42,
    test_fraction: float = 0.2,
) -> RiskRun:
    """Rule score and label per active supplier, plus a forest that learns the label."""
    t = tables
    feats = risk.supplier_features(
        t["suppliers"], t["purchase_orders"], t["goods_receipts"], t["quality_inspections"],
        t["communications"], t["contracts"],
    )
    scored = risk.scored_features(feats, high_breaches, low_breaches)
    split = _materialise(spark, split_stratified(scored, "supplier_id", "risk_label", test_fraction, seed), f"{out}/features")
    model = classification.fit_risk_classifier(split.where(~F.col("is_test")), trees, seed)
    model_path = f"{out}/models/risk_classifier"
    model.write().overwrite().save(model_path)
    pred = _materialise(spark, classification.predict_labels(model, split), f"{out}/predictions")
    scores = _materialise(
        spark,
        pred.select(
            "supplier_id", "name", "category", "on_time_rate", "avg_defect_rate", "risk_score", "risk_label",
            "predicted_label",
        ),
        f"{out}/risk_scores",
    )
    labels = pred.select("risk_label").distinct()
    confusion = classification.confusion_matrix(pred, labels)
    metrics = _materialise(spark, classification.classification_metrics(confusion), f"{out}/metrics")
    return RiskRun(scores, pred, confusion, metrics, model_path)


def risk_model_reload(spark: SparkSession, run: RiskRun) -> DataFrame:
    """Score every supplier with the saved classifier and compare with the fitted one."""
    reloaded = PipelineModel.load(run.model_path)
    again = classification.predict_labels(reloaded, run.predictions.drop("predicted_label"))
    return (
        again.select("supplier_id", F.col("predicted_label").alias("_new"))
        .join(run.predictions.select("supplier_id", "predicted_label"), "supplier_id")
        .select(
            "supplier_id",
            F.col("_new").alias("predicted_label"),
            F.col("_new").eqNullSafe(F.col("predicted_label")).alias("same_as_before"),
        )
    )


# ------------------------------------------------------------------ forecast

@dataclass
class ForecastRun:
    forecasts: DataFrame
    failures: DataFrame


def lead_time_forecast(
    spark: SparkSession, po: DataFrame, out: str, k: int = 5, min_months: int = 12, steps: int = 3
) -> ForecastRun:
    """ARIMA(2,1,2) forecasts for the k suppliers with most completed orders.

    A candidate with too few observed months, or whose fit fails, is dropped,
    not replaced, and reported among the failures with the reason.
    """
    top = _materialise(spark, portfolio.top_volume_suppliers(po, k).select("supplier_id"), f"{out}/candidates")
    observed = leadtime.monthly_observed(po).join(F.broadcast(top), "supplier_id", "left_semi")
    series = leadtime.monthly_series_filled(po, min_months, observed=observed)
    fits = _materialise(spark, forecast.forecast_series(series, steps), f"{out}/fits")
    published = _materialise(spark, forecast.published_forecasts(fits), f"{out}/forecasts").orderBy("supplier_id", "month")
    reason = F.coalesce("message", F.lit(f"fewer than {min_months} months with completed orders"))
    failures = top.join(fits.where("fit_ok"), "supplier_id", "left_anti").join(fits.where("not fit_ok"), "supplier_id", "left")
    return ForecastRun(published, _materialise(spark, failures.select("supplier_id", reason.alias("reason")), f"{out}/failures"))


def lead_time_forecast_backtest(spark: SparkSession, po: DataFrame, out: str, held_out: int = 3, min_months: int = 12) -> DataFrame:
    """Forecast each supplier's last months from the ones before, and compare with what happened.

    Held out are the ``held_out`` calendar months that end with a supplier's
    last month with completed orders. The model sees only earlier months; it
    forecasts from the last of these on through the held-out ones, however many
    months lie between. ``naive_mae`` is the error of expecting the last known
    month to repeat. One row per supplier, also where no forecast was possible.
    """
    observed = _materialise(spark, leadtime.monthly_observed(po).where("supplier_id is not null"), f"{out}/observed")
    last = observed.groupBy("supplier_id").agg(F.max("month").alias("last"))
    months = observed.join(last, "supplier_id").withColumn("known", F.col("month") <= F.add_months("last", -held_out))
    spans = months.groupBy("supplier_id").agg(
        F.max("last").alias("last"),
        F.count_if("known").alias("n_train_months"),
        F.count_if(~F.col("known")).alias("n_test_months"),
        F.max_by("lead_time", F.when(F.col("known"), F.col("month"))).alias("latest"),
        F.max(F.when(F.col("known"), F.col("month"))).alias("train_end"),
    )
    series = leadtime.monthly_series_filled(po, min_months, observed=months.where("known").select("supplier_id", "month", "lead_time"))
    ahead = F.months_between("last", "train_end").cast("int")
    series = series.join(spans.select("supplier_id", ahead.alias("ahead")), "supplier_id")
    fits = _materialise(spark, forecast.forecast_series(series, F.col("ahead")), f"{out}/fits")

    tested = months.where("not known").join(fits.where("fit_ok"), ["supplier_id", "month"], "left")
    tested = tested.join(spans.select("supplier_id", "latest"), "supplier_id")
    within = F.col("lead_time").between(F.col("lower_95"), F.col("upper_95"))
    errors = tested.groupBy("supplier_id").agg(
        F.avg(F.abs(F.col("lead_time") - F.col("predicted_lead_time_days"))).alias("mae"),
        F.count_if(within).alias("n_in_bounds"),
        F.avg(F.abs(F.col("lead_time") - F.col("latest"))).alias("naive_mae"),
    )
    outcome = F.when(F.col("n_train_months") < min_months, "too_short").when(F.col("mae").isNull(), "fit_failed").otherwise("forecast")
    return spans.join(errors, "supplier_id").select(
        "supplier_id",
        "n_train_months",
        "n_test_months",
        outcome.alias("outcome"),
        "mae",
        F.when(F.col("mae").isNotNull(), F.col("n_in_bounds")).alias("n_in_bounds"),
        "naive_mae",
    )


# ------------------------------------------------------------------ anomalies

def receipt_anomaly_detection(
    spark: SparkSession,
    tables: Tables,
    out: str,
    contamination: float = 0.05,
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Isolation-forest scores of every receipt; the top ``contamination`` share is flagged."""
    t = tables
    feats = _materialise(
        spark,
        receipt_features(t["goods_receipts"], t["quality_inspections"], t["purchase_orders"], t["suppliers"]),
        f"{out}/features",
    )
    names = list(RECEIPT_FEATURES)
    complete = F.lit(True)
    for c in names:
        complete = complete & F.col(c).isNotNull()
    rows = feats.where(complete)
    nodes, psi = fit_isolation_forest(spark, rows, names, ["receipt_id", "po_id"], trees, sample, seed)
    nodes = _materialise(spark, nodes, f"{out}/forest_nodes")
    forest = Forest.from_nodes(nodes.toPandas(), psi)  # bounded: trees * (2 * psi - 1) rows
    scored = score_rows(spark, rows, names, forest)
    scored = _materialise(spark, scored, f"{out}/scored")
    accuracy = 100_000
    cut = scored.agg(F.percentile_approx("_iso", 1.0 - contamination, accuracy).alias("_cut"))
    diff = F.col("_iso") - F.col("_cut")
    flagged = (
        scored.withColumn("_one", F.lit(1))
        .join(F.broadcast(cut.withColumn("_one", F.lit(1))), "_one")
        .select(*feats.columns, round_half_even(diff, 4).alias("anomaly_score"), F.when(diff > 0, 1).otherwise(0).alias("is_anomaly"))
    )
    unscored = feats.where(~complete).select(
        *feats.columns, F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("int").alias("is_anomaly")
    )
    return _materialise(spark, flagged.unionByName(unscored), f"{out}/anomalies")


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    return anomalies.agg(
        F.count(F.lit(1)).alias("total_receipts_analyzed"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies_detected"),
    ).select(
        "total_receipts_analyzed",
        "anomalies_detected",
        F.coalesce(
            F.try_divide(F.col("anomalies_detected") * F.lit(100.0), F.col("total_receipts_analyzed").cast("double")),
            F.lit(0.0),
        ).alias("anomaly_rate_pct"),
    )


def top_anomalies(anomalies: DataFrame, k: int = 15, flagged_only: bool = True) -> DataFrame:
    if not 1 <= int(k) <= 100:
        raise ValueError("k must be between 1 and 100")
    rows = anomalies.where(F.col("anomaly_score").isNotNull())
    if flagged_only:
        rows = rows.where(F.col("is_anomaly") == 1)
    return (
        rows.orderBy(F.col("anomaly_score").desc(), F.col("receipt_id").asc())
        .limit(int(k))
        .select(
            "receipt_id",
            "supplier_name",
            F.date_format("received_date", "yyyy-MM-dd").alias("received_date"),
            "defect_rate_pct",
            "delivery_delay_days",
            "anomaly_score",
            "is_anomaly",
        )
    )


def risk_suppliers(scores: DataFrame, k: int = 10) -> DataFrame:
    if not 1 <= int(k) <= 100:
        raise ValueError("k must be between 1 and 100")
    return (
        scores.orderBy(F.col("risk_score").desc(), F.col("supplier_id").asc())
        .limit(int(k))
        .select("supplier_id", "name", "category", "on_time_rate", "avg_defect_rate", "risk_score", "predicted_label")
    )


# ------------------------------------------------------------------ all at once

def model_training_run(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    """Run the four workflows and publish one metrics document as JSON.

    Stops at the first failing workflow and names it.
    """
    steps: dict[str, object] = {}

    def run(name, fn):
        try:
            steps[name] = fn()
        except Exception as exc:
            raise RuntimeError(f"workflow {name} failed: {exc}") from exc

    run("lead_time_model_training", lambda: lead_time_model_training(spark, tables, f"{out}/lead_time"))
    run("supplier_risk_scoring", lambda: supplier_risk_scoring(spark, tables, f"{out}/risk"))
    run("lead_time_forecast", lambda: lead_time_forecast(spark, tables["purchase_orders"], f"{out}/forecast"))
    run("receipt_anomaly_detection", lambda: receipt_anomaly_detection(spark, tables, f"{out}/anomaly"))
    return publish_training_metrics(
        spark,
        steps["lead_time_model_training"],
        steps["supplier_risk_scoring"],
        steps["receipt_anomaly_detection"],
        f"{out}/model_metrics",
    )


def publish_training_metrics(
    spark: SparkSession, lt: LeadTimeRun, rk: RiskRun, anomalies: DataFrame, path: str
) -> DataFrame:
    """One row of three metric structs, written as a JSON document and read back."""
    m = lt.metrics
    lin = m.where(F.col("model") == "linear").select(F.col("rmse").alias("rmse_lr"), F.col("r_squared").alias("r2_lr"), "n_rows")
    rf = m.where(F.col("model") == "forest").select(
        F.col("rmse").alias("rmse_rf"), F.col("mae").alias("mae_rf"), F.col("r_squared").alias("r2_rf")
    )
    n_scored = rk.scores.agg(F.count(F.lit(1)).alias("num_suppliers_scored"))
    an = anomaly_summary(anomalies)
    one = F.lit(1)
    doc = (
        lin.withColumn("_one", one)
        .join(rf.withColumn("_one", one), "_one")
        .join(rk.metrics.withColumn("_one", one), "_one")
        .join(n_scored.withColumn("_one", one), "_one")
        .join(an.withColumn("_one", one), "_one")
        .select(
            F.struct(
                "rmse_lr", "r2_lr", "rmse_rf", "mae_rf", "r2_rf", F.col("n_rows").cast("long").alias("num_training_rows")
            ).alias("model1_lead_time_forecasting"),
            F.struct("accuracy", "weighted_f1", "num_suppliers_scored").alias("model2_supplier_risk_classification"),
            F.struct("total_receipts_analyzed", "anomalies_detected", "anomaly_rate_pct").alias(
                "model3_anomaly_detection"
            ),
        )
    )
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)
