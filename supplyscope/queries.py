"""Named reports over a folder of the six procurement tables.

Each function takes ``(spark, root)`` where ``root`` holds
``<table>.parquet`` for the six tables, reads what it needs with the
declared schemas and returns a lazy DataFrame. Parameters are the
dashboard defaults: no scope, the business date 2026-04-09, the usual k.
Jobs that write (stored tables, models, streams) keep their outputs under
the session's shared folder (see :mod:`supplyscope.workspace`). Reports
derived from one model run (metrics, predictions, importances) reuse that
run's stored outputs within the same Spark application, as long as the input
files stay as they are; :func:`forget_runs` drops them so the next report refits.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.models import early_warning
from supplyscope.operators import (
    duplicates,
    engagement,
    leadtime,
    portfolio,
    prices,
    quality,
    receiving,
    risk,
    sourcing,
    trends,
)
from supplyscope.operators.scope import Scope
from supplyscope.operators.scope import orders_in_scope as _orders_in_scope
from supplyscope.plans import model_jobs
from supplyscope.sources import io
from supplyscope.sources.schemas import TABLES
from supplyscope.streaming import jobs as streaming_jobs
from supplyscope.workspace import shared_path

AS_OF = _dt.date(2026, 4, 9)


_RUNS: dict[tuple[str, str, str, int], object] = {}


def _input_state(spark: SparkSession, root: str, tables: tuple[str, ...]) -> int:
    """A number that changes when a file of these tables is replaced, added or removed."""
    files = spark.read.format("binaryFile").load([io.table_path(root, t) for t in tables])
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def _once(spark: SparkSession, job: str, root: str, tables: tuple[str, ...], build):
    """The run of ``job`` over the present files of ``tables`` in this application, fitted once.

    ``build`` takes these tables, by name, and the folder for the run's outputs, a new one each time.
    """
    key = (spark.sparkContext.applicationId, job, root.rstrip("/"), _input_state(spark, root, tables))
    if key not in _RUNS:
        _RUNS[key] = build(io.read_tables(spark, root, tables), _new_dir(spark, job))
    return _RUNS[key]


def _new_dir(spark: SparkSession, job: str) -> str:
    return shared_path(spark, job, uuid.uuid4().hex)


def forget_runs() -> None:
    _RUNS.clear()


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [io.read_table(spark, root, n) for n in names]


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return io.read_tables(spark, root)


# Version of the on-disk layout of job outputs and stream checkpoints; a new
# layout gets new folders instead of resuming from an incompatible old one.
OUTPUT_LAYOUT = "3"


def _run_dir(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of ``job`` for the input folder ``root`` (stable across reruns)."""
    tag = hashlib.sha1(f"{root.rstrip('/')}|{OUTPUT_LAYOUT}".encode()).hexdigest()[:12]
    return shared_path(spark, job, tag)


def _features(spark: SparkSession, root: str) -> DataFrame:
    sup, po, gr, qi, comm, ct = _t(spark, root, *TABLES)
    return risk.supplier_features(sup, po, gr, qi, comm, ct)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return risk.scored_features(_features(spark, root))


# ------------------------------------------------------------ ingest and quality

def load_procurement_tables(spark: SparkSession, root: str) -> DataFrame:
    return io.load_procurement_tables(spark, root, _run_dir(spark, "stored_tables", root))


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    return io.export_tables_csv(spark, _all(spark, root), _run_dir(spark, "csv_export", root))


# ------------------------------------------------------------ orders and portfolio

def orders_in_scope(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return _orders_in_scope(po)


def order_delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.order_delivery_facts(po)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    sup, po, qi, ct = _t(spark, root, "suppliers", "purchase_orders", "quality_inspections", "contracts")
    return portfolio.executive_kpis(sup, po, qi, ct, as_of=AS_OF)


def top_on_time_suppliers(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return portfolio.top_on_time_suppliers(po, sup)


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.order_status_mix(po)


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.monthly_order_volume(po)


def category_lead_time(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.category_lead_time(po)


def seasonality_ratio(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.seasonality_ratio(po)


def sla_breach_ranking(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return portfolio.sla_breach_ranking(po, sup)


def top_volume_suppliers(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return portfolio.top_volume_suppliers(po)


def monthly_supplier_kpis(spark: SparkSession, root: str) -> DataFrame:
    po, gr, qi, comm = _t(spark, root, "purchase_orders", "goods_receipts", "quality_inspections", "communications")
    return portfolio.monthly_supplier_kpis(po, gr, qi, comm)


# ------------------------------------------------------------ quality

def graded_inspections(spark: SparkSession, root: str) -> DataFrame:
    (qi,) = _t(spark, root, "quality_inspections")
    return quality.graded_inspections(qi)


def defect_histogram(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return quality.defect_histogram(qi, gr, po)


def defect_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return quality.defect_vs_delay(qi, gr, po)


def defect_heatmap(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po, sup = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders", "suppliers")
    return quality.defect_heatmap(quality.defect_vs_delay(qi, gr, po), sup)


def inspection_result_mix(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return quality.inspection_result_mix(qi, gr, po)


# ------------------------------------------------------------ communications and contracts

def slowest_responders(spark: SparkSession, root: str) -> DataFrame:
    comm, sup = _t(spark, root, "communications", "suppliers")
    return engagement.slowest_responders(comm, sup)


def response_sla(spark: SparkSession, root: str) -> DataFrame:
    (comm,) = _t(spark, root, "communications")
    return engagement.response_sla(comm)


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    (comm,) = _t(spark, root, "communications")
    return engagement.channel_mix(comm)


def contract_timeline(spark: SparkSession, root: str) -> DataFrame:
    ct, sup = _t(spark, root, "contracts", "suppliers")
    return engagement.contract_timeline(ct, sup, AS_OF)


def expiring_contracts(spark: SparkSession, root: str) -> DataFrame:
    ct, sup = _t(spark, root, "contracts", "suppliers")
    return engagement.expiring_contracts(ct, sup, AS_OF)


def renewal_status_mix(spark: SparkSession, root: str) -> DataFrame:
    (ct,) = _t(spark, root, "contracts")
    return engagement.renewal_status_mix(ct)


# ------------------------------------------------------------ supplier risk

def supplier_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return risk.supplier_delivery_stats(po)


def supplier_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return risk.supplier_defect_rate(qi, gr, po)


def supplier_response_time(spark: SparkSession, root: str) -> DataFrame:
    (comm,) = _t(spark, root, "communications")
    return risk.supplier_response_time(comm)


def supplier_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    gr, po = _t(spark, root, "goods_receipts", "purchase_orders")
    return risk.supplier_fulfillment(gr, po)


def supplier_contract_compliance(spark: SparkSession, root: str) -> DataFrame:
    (ct,) = _t(spark, root, "contracts")
    return risk.supplier_contract_compliance(ct)


def supplier_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def supplier_risk_labels(spark: SparkSession, root: str) -> DataFrame:
    return risk.supplier_risk_labels(_features(spark, root))


def supplier_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return risk.supplier_risk_score(_features(spark, root))


def risk_label_mix(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_label_mix(risk.supplier_risk_labels(_features(spark, root)))


def risk_score_summary(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_score_summary(risk.supplier_risk_score(_features(spark, root)))


def risk_score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_score_quantiles_approx(risk.supplier_risk_score(_features(spark, root)))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    sup, po = _t(spark, root, "suppliers", "purchase_orders")
    return risk.supplier_scorecard(_scored(spark, root), sup, po)


def supplier_radar(spark: SparkSession, root: str) -> DataFrame:
    comm, gr, po = _t(spark, root, "communications", "goods_receipts", "purchase_orders")
    return risk.supplier_radar(_scored(spark, root), comm, gr, po)


def category_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return risk.category_benchmark(_features(spark, root))


def performance_ranking(spark: SparkSession, root: str) -> DataFrame:
    return risk.performance_ranking(_scored(spark, root))


def supplier_quadrant(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return risk.supplier_quadrant(_scored(spark, root), po)


def quarterly_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return risk.quarterly_risk_scores(*_t(spark, root, *TABLES))


def category_risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    return risk.category_risk_rollup(supplier_scorecard(spark, root))


def supplier_profile(spark: SparkSession, root: str) -> DataFrame:
    po, gr, comm, ct = _t(spark, root, "purchase_orders", "goods_receipts", "communications", "contracts")
    return risk.supplier_profile(_scored(spark, root), po, gr, comm, ct, AS_OF)


# ------------------------------------------------------------ lead time

def _ordered_suppliers(po: DataFrame) -> DataFrame:
    """Every supplier id that has orders: the charts cover the whole portfolio."""
    return po.select("supplier_id").where("supplier_id IS NOT NULL").distinct()


def monthly_lead_time(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return leadtime.monthly_lead_time(po, sup)


def lead_time_volatility(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return leadtime.lead_time_volatility(po, sup)


def lead_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return leadtime.lead_time_distribution(po)


def lead_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return leadtime.lead_time_quantiles_approx(po)


def supplier_history(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return leadtime.supplier_history(po)


def monthly_series_filled(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return leadtime.monthly_series_filled(po)


# ------------------------------------------------------------ models

def _risk_run(spark: SparkSession, root: str) -> model_jobs.RiskRun:
    return _once(spark, "risk", root, TABLES, lambda tables, out: model_jobs.supplier_risk_scoring(spark, tables, out))


def supplier_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    return _risk_run(spark, root).scores


def risk_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _risk_run(spark, root).metrics


def risk_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _risk_run(spark, root).confusion


def risk_model_reload(spark: SparkSession, root: str) -> DataFrame:
    run = model_jobs.supplier_risk_scoring(spark, _all(spark, root), _new_dir(spark, "risk"))
    return model_jobs.risk_model_reload(spark, run)


def risk_suppliers_api(spark: SparkSession, root: str) -> DataFrame:
    return model_jobs.risk_suppliers(_risk_run(spark, root).scores, k=10)


def _lead_time_run(spark: SparkSession, root: str) -> model_jobs.LeadTimeRun:
    return _once(spark, "lead_time", root, ("purchase_orders",), lambda tables, out: model_jobs.lead_time_model_training(spark, tables, out))


def lead_time_model_training(spark: SparkSession, root: str) -> DataFrame:
    return _lead_time_run(spark, root).metrics


def linear_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return _lead_time_run(spark, root).linear_predictions


def forest_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return _lead_time_run(spark, root).forest_predictions


def lead_time_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return _lead_time_run(spark, root).importances


def _forecast_run(spark: SparkSession, root: str) -> model_jobs.ForecastRun:
    return _once(
        spark, "forecast", root, ("purchase_orders",), lambda tables, out: model_jobs.lead_time_forecast(spark, tables["purchase_orders"], out)
    )


def lead_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_run(spark, root).forecasts


def lead_time_forecast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Which of the suppliers chosen for a forecast got none, and why."""
    return _forecast_run(spark, root).failures


def lead_time_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return model_jobs.lead_time_forecast_backtest(spark, po, _new_dir(spark, "backtest"))


def forecast_with_history(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return leadtime.forecast_with_history(po, sup, _forecast_run(spark, root).forecasts, _ordered_suppliers(po))


def _anomalies(spark: SparkSession, root: str) -> DataFrame:
    tables = ("suppliers", "purchase_orders", "goods_receipts", "quality_inspections")
    return _once(spark, "anomaly", root, tables, lambda read, out: model_jobs.receipt_anomaly_detection(spark, read, out))


def receipt_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return _anomalies(spark, root)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    return model_jobs.anomaly_summary(_anomalies(spark, root))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return model_jobs.top_anomalies(_anomalies(spark, root), k=15, flagged_only=True)


def portfolio_summary_api(spark: SparkSession, root: str) -> DataFrame:
    sup, po = _t(spark, root, "suppliers", "purchase_orders")
    return portfolio.portfolio_summary(sup, po, _anomalies(spark, root), _dt.datetime(2026, 4, 9, 0, 0, 0))


def model_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit the four workflows anew and publish one metrics document."""
    return model_jobs.model_training_run(spark, _all(spark, root), _new_dir(spark, "training"))


# ------------------------------------------------------------ streams

def orders_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    (sup,) = _t(spark, root, "suppliers")
    return streaming_jobs.orders_stream_ingest(
        spark, io.table_path(root, "purchase_orders"), sup, _run_dir(spark, "orders_stream_ingest", root)
    )


def delivery_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming_jobs.delivery_stats_stream(
        spark, io.table_path(root, "purchase_orders"), _run_dir(spark, "delivery_stats_stream", root)
    )


def response_time_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming_jobs.response_time_stream(
        spark, io.table_path(root, "communications"), _run_dir(spark, "response_time_stream", root)
    )


def monthly_order_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming_jobs.monthly_order_volume_stream(
        spark, io.table_path(root, "purchase_orders"), _run_dir(spark, "monthly_order_volume_stream", root)
    )


def inspection_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    gr, po = _t(spark, root, "goods_receipts", "purchase_orders")
    out = _run_dir(spark, "inspection_alerts_stream", root)
    return streaming_jobs.inspection_alerts_stream(spark, io.table_path(root, "quality_inspections"), gr, po, out)


def supplier_defect_window_stream(spark: SparkSession, root: str) -> DataFrame:
    gr, po = _t(spark, root, "goods_receipts", "purchase_orders")
    out = _run_dir(spark, "supplier_defect_window_stream", root)
    return streaming_jobs.supplier_defect_window_stream(spark, io.table_path(root, "quality_inspections"), gr, po, out)


# ------------------------------------------------------------ trends, receiving and sourcing

def supplier_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.supplier_risk_trend(quarterly_risk_scores(spark, root))


def supplier_defect_trend(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return trends.supplier_defect_trend(qi, gr, po)


def monthly_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return trends.monthly_open_backlog(po)


def order_receipt_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    po, gr = _t(spark, root, "purchase_orders", "goods_receipts")
    return receiving.order_receipt_reconciliation(po, gr)


def warehouse_receipt_quality(spark: SparkSession, root: str) -> DataFrame:
    gr, qi = _t(spark, root, "goods_receipts", "quality_inspections")
    return receiving.warehouse_receipt_quality(gr, qi)


def alternative_suppliers(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return sourcing.alternative_suppliers(_scored(spark, root), po)


def contract_lapse_cost(spark: SparkSession, root: str) -> DataFrame:
    ct, po, sup = _t(spark, root, "contracts", "purchase_orders", "suppliers")
    return sourcing.contract_lapse_cost(ct, po, sup, AS_OF)


def late_delivery_messages(spark: SparkSession, root: str) -> DataFrame:
    comm, po = _t(spark, root, "communications", "purchase_orders")
    return engagement.late_delivery_messages(comm, po)


def contract_delay_penalties(spark: SparkSession, root: str) -> DataFrame:
    po, ct = _t(spark, root, "purchase_orders", "contracts")
    return engagement.contract_delay_penalties(po, ct)


def duplicate_supplier_candidates(spark: SparkSession, root: str) -> DataFrame:
    (sup,) = _t(spark, root, "suppliers")
    return duplicates.duplicate_supplier_candidates(sup)


def material_price_breaks(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return prices.material_price_breaks(po)


def safety_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    (po,) = _t(spark, root, "purchase_orders")
    return sourcing.safety_stock_plan(po, AS_OF)


def spend_cube(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return sourcing.spend_cube(po, sup)


def early_risk_warning(spark: SparkSession, root: str) -> DataFrame:
    return early_warning.early_risk_warning(quarterly_risk_scores(spark, root), _new_dir(spark, "early-warning"), _dt.date(2025, 10, 1))


# ------------------------------------------------------------ further KPIs

def inspection_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders")
    return quality.inspection_failure_rate(qi, gr, po)


def cost_variance_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return portfolio.cost_variance_by_supplier(po, sup)


def cost_variance_by_month(spark: SparkSession, root: str) -> DataFrame:
    po, sup = _t(spark, root, "purchase_orders", "suppliers")
    return portfolio.cost_variance_by_month(po, sup)


def unresolved_communications(spark: SparkSession, root: str) -> DataFrame:
    (comm,) = _t(spark, root, "communications")
    return engagement.unresolved_communications(comm, AS_OF)


def supplier_sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    po, ct = _t(spark, root, "purchase_orders", "contracts")
    return engagement.supplier_sla_compliance(po, ct)


def supplier_defect_limit_compliance(spark: SparkSession, root: str) -> DataFrame:
    qi, gr, po, ct = _t(spark, root, "quality_inspections", "goods_receipts", "purchase_orders", "contracts")
    return engagement.supplier_defect_limit_compliance(qi, gr, po, ct)
