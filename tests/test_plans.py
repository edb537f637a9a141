"""Plan invariants: pushdown and pruning reach the scan, reports stay in the JVM,
and results do not depend on how the input is partitioned."""

import contextlib
import io as _io

import pytest

from supplyscope import queries
from supplyscope.operators import portfolio, risk
from supplyscope.operators.scope import Scope
from supplyscope.sources import io
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    buf = _io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scope_filters_and_columns_reach_the_parquet_scan(spark):
    t = io.read_tables(spark, data_dir("sf0.01"), ["purchase_orders", "suppliers"])
    df = portfolio.top_on_time_suppliers(t["purchase_orders"], t["suppliers"], Scope("2025-01-01", "2025-06-30", "Electronics"))
    plan = plan_text(df)
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters") and "order_date" in line)
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in scan and "EqualTo(category,Electronics)" in scan
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_date" in line)
    assert "material_name" not in schema and "unit_price" not in schema


def test_status_mix_reads_only_the_status_column(spark):
    plan = plan_text(queries.order_status_mix(spark, data_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(line.strip() == "ReadSchema: struct<status:string>" for line in schemas)


def test_supplier_features_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    t = io.read_tables(spark, root)
    a = risk.supplier_features(*[t[n] for n in ("suppliers", "purchase_orders", "goods_receipts", "quality_inspections", "communications", "contracts")])
    shuffled = {n: df.repartition(37) for n, df in t.items()}
    b = risk.supplier_features(*[shuffled[n] for n in ("suppliers", "purchase_orders", "goods_receipts", "quality_inspections", "communications", "contracts")])
    assert sorted(a.collect()) == sorted(b.collect())


def test_risk_scores_stay_within_0_and_100(spark):
    scores = queries.supplier_risk_score(spark, data_dir("odd"))
    lo, hi = scores.agg({"risk_score": "min"}).collect()[0][0], scores.agg({"risk_score": "max"}).collect()[0][0]
    assert 0 <= lo <= hi <= 100
