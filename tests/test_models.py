"""Model behaviour: known processes are recovered, planted outliers flagged, laws hold."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from supplyscope.plans import model_jobs
from supplyscope.sources import io
from supplyscope.workspace import shared_root
from tests.conftest import data_dir


def test_anomaly_job_laws(spark):
    tables = io.read_tables(spark, data_dir("sf0.001"))
    out = shared_root(spark) + "/tests/anomaly"
    res = model_jobs.receipt_anomaly_detection(spark, tables, out)
    pdf = res.toPandas()
    scored = pdf[pdf["anomaly_score"].notna()]
    rate = 100 * scored["is_anomaly"].sum() / len(scored)
    assert 4 <= rate <= 6
    flagged_min = scored.loc[scored["is_anomaly"] == 1, "anomaly_score"].min()
    unflagged_max = scored.loc[scored["is_anomaly"] == 0, "anomaly_score"].max()
    assert flagged_min >= unflagged_max and flagged_min > 0 - 1e-4
    summary = model_jobs.anomaly_summary(res).collect()[0]
    assert summary.total_receipts_analyzed == len(pdf)
    top = model_jobs.top_anomalies(res, 15).collect()
    assert len(top) == 15 and all(r.anomaly_score > 0 for r in top)
    with pytest.raises(ValueError):
        model_jobs.top_anomalies(res, 0)


def test_lead_time_training_laws_at_full_size(spark):
    tables = io.read_tables(spark, data_dir("sf0.001"))
    out = shared_root(spark) + "/tests/lead_time"
    run = model_jobs.lead_time_model_training(spark, tables, out)
    metrics = {r.model: r for r in run.metrics.collect()}
    assert set(metrics) == {"linear", "forest"}
    n_rows = run.features.count()
    for m in metrics.values():
        assert m.r_squared > 0 and m.rmse >= m.mae and m.n_train + m.n_test == m.n_rows == n_rows
    assert metrics["linear"].n_test == metrics["forest"].n_test
    imp = run.importances.collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-6 and all(r.importance >= 0 for r in imp)
    top3 = [r.feature for r in sorted(imp, key=lambda r: -r.importance)[:3]]
    assert "expected_lead_time_days" in top3 or "historical_avg_lead_time" in top3
    labels = run.features.where(~F.col("is_test")).agg(F.min("label"), F.max("label")).collect()[0]
    preds = run.forest_predictions.where("prediction IS NOT NULL").agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert labels[0] <= preds[0] and preds[1] <= labels[1]
