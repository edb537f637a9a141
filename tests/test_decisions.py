"""Trend, receiving and sourcing reports against rows worked out by hand; all input is made up."""

import datetime as dt
import os
import tempfile

import pytest

from supplyscope.operators import portfolio, receiving, sourcing, trends
from supplyscope.streaming import jobs
from tests.tables import D, make, order


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_risk_trend_skips_missing_quarters(spark):
    quarterly = spark.createDataFrame(
        [("A", D(2025, 1, 1), 40.10, "Medium"), ("A", D(2025, 10, 1), 55.15, "High"), ("A", D(2026, 1, 1), 55.15, "Low"), ("B", D(2025, 1, 1), 9.0, "Low")],
        "supplier_id string, quarter date, risk_score double, risk_label string",
    )
    found = rows(trends.supplier_risk_trend(quarterly), "quarter", "previous_quarter", "score_change", "label_change", "is_rising")
    assert found == [
        (D(2025, 10, 1), D(2025, 1, 1), 15.05, "worse", True),
        (D(2026, 1, 1), D(2025, 10, 1), 0.0, "better", False),
    ]


def test_defect_trend_of_straight_and_flat_lines(spark):
    months = [D(2023 + k // 12, k % 12 + 1, 15) for k in range(37)]
    rates = {"FALLS": [12 - k / 4 for k in range(37)], "FLAT": [5.0] * 37, "SHORT": [1.0] * 11}
    inspections = [
        dict(inspection_id=f"{s}{k}", receipt_id=f"R{s}", inspection_date=months[k], defect_rate_pct=float(y)) for s, ys in rates.items() for k, y in enumerate(ys)
    ]
    receipts = make(spark, "goods_receipts", [dict(receipt_id=f"R{s}", po_id=f"P{s}") for s in rates] * 2)
    orders = make(spark, "purchase_orders", [order(f"P{s}", supplier_id=s) for s in rates])
    found = {r.supplier_id: r for r in trends.supplier_defect_trend(make(spark, "quality_inspections", inspections * 2), receipts, orders).collect()}
    assert set(found) == {"FALLS", "FLAT"}
    falls = found["FALLS"]
    assert (falls.trend, falls.n_months, found["FLAT"].trend) == ("improving", 37, "steady")
    assert (falls.start_level, falls.end_level, falls.slope_per_month) == pytest.approx((12, 3, -0.25))


def test_backlog_at_month_ends(spark):
    orders = [
        order("P1", order_date=D(2024, 12, 5), expected=D(2025, 1, 31), actual=D(2025, 2, 28), total_value=10.0),
        order("P2", order_date=D(2025, 2, 1), expected=None, status="Pending", total_value=None),
        order("P3", order_date=D(2025, 1, 1), status="Delivered"),
        order("P4", order_date=D(2025, 1, 1), actual=D(2025, 3, 1), status="Cancelled"),
        order("P5", order_date=D(2025, 1, 2), expected=D(2025, 1, 30), actual=D(2025, 2, 1), status=None, total_value=5.0),
    ]
    found = trends.monthly_open_backlog(make(spark, "purchase_orders", [*orders, orders[0]]), D(2025, 1, 1), D(2025, 3, 1))
    assert rows(found, "month_end", "n_open", "n_overdue", "open_value") == [
        (D(2025, 1, 31), 2, 1, 15.0),
        (D(2025, 2, 28), 1, 0, 0.0),
        (D(2025, 3, 31), 1, 0, 0.0),
    ]


def test_orders_against_receipts(spark):
    orders = [order("SHORT"), order("OVER", status="Pending"), order("NONE"), order("OPEN", status="Pending"), order("BLANK", quantity=None)]
    receipts = [("1", "SHORT", 30.0, "Accepted"), ("2", "SHORT", 50.0, "Rejected"), ("3", "OVER", 101.0, None), ("4", "LOST", 1.0, "Rejected"), ("5", None, None, None), ("6", "BLANK", 1.0, "")]
    receipts = [dict(receipt_id=r, po_id=p, received_quantity=q, condition=c) for r, p, q, c in receipts]
    found = receiving.order_receipt_reconciliation(make(spark, "purchase_orders", orders * 2), make(spark, "goods_receipts", receipts * 2))
    assert rows(found, "po_id", "n_receipts", "received_quantity", "rejected_quantity", "outcome", "missing_value") == [
        ("BLANK", 1, 1.0, 0.0, "unknown", None),
        ("LOST", 1, 1.0, 1.0, "no_order", None),
        ("NONE", 0, None, 0.0, "no_receipt", 1000.0),
        ("OVER", 1, 101.0, 0.0, "over", 0.0),
        ("SHORT", 2, 80.0, 50.0, "short", 200.0),
        (None, 1, None, 0.0, "no_order", None),
    ]


def test_warehouse_counts_copies_once(spark):
    receipts = [("1", "W", "Accepted"), ("2", "W", "accepted"), ("3", None, "Rejected"), ("4", None, None)]
    receipts = make(spark, "goods_receipts", [dict(receipt_id=r, warehouse_location=w, condition=c) for r, w, c in receipts] * 2)
    inspections = [("a", "1", 1.0), ("b", "1", 4.0), ("c", "2", None), ("d", "LOST", 50.0)]
    inspections = make(spark, "quality_inspections", [dict(inspection_id=i, receipt_id=r, defect_rate_pct=d) for i, r, d in inspections] * 2)
    assert [tuple(r) for r in receiving.warehouse_receipt_quality(receipts, inspections).orderBy("warehouse_location").collect()] == [
        (None, 2, 0, 0, 1, 1, 0, None),
        ("W", 2, 1, 0, 0, 1, 3, 2.5),
    ]


def test_alternatives_are_the_least_risky(spark):
    scores = [("H1", 90.0, "High"), ("H2", 80.0, "High"), ("A", 5.0, "Low"), ("B", 5.0, "Medium"), ("C", 7.0, "Low"), ("D", 9.0, "Low")]
    scored = spark.createDataFrame(scores, "supplier_id string, risk_score double, risk_label string")
    bolts = [order(f"P{s}", supplier_id=s, material_name="bolt") for s in ("H1", "H2", "A", "B", "C", "D", "GONE")]
    orders = [*bolts, *bolts, order("P8", supplier_id="H1", material_name="nut"), order("P9", supplier_id="A", material_name="nut", status="Pending")]
    found = rows(sourcing.alternative_suppliers(scored, make(spark, "purchase_orders", orders)), "supplier_id", "material_name", "rank", "alternative_id", "n_alternatives")
    three = [(1, "A", 4), (2, "B", 4), (3, "C", 4)]
    assert found == sorted([*((s, "bolt", *t) for s in ("H1", "H2") for t in three), ("H1", "nut", 0, None, 0)], key=str)


def test_lapsing_contracts_cost_a_premium(spark):
    as_of = D(2026, 4, 9)
    contracts = [("1", "S1", D(2025, 1, 1), as_of), ("2", "S1", D(2026, 5, 9), D(2027, 1, 1)), ("3", "S2", None, D(2026, 5, 9)), ("4", "S3", None, D(2026, 5, 10))]
    contracts = make(spark, "contracts", [dict(contract_id=c, supplier_id=s, start_date=a, end_date=b) for c, s, a, b in contracts] * 2)
    orders = [
        order("P1", order_date=as_of, total_value=42e6, status=None),
        order("P2", order_date=as_of - dt.timedelta(365), total_value=1.0),
        order("P3", order_date=as_of, total_value=1.0, status="Cancelled"),
    ]
    suppliers = make(spark, "suppliers", [dict(supplier_id="S1", name="One")])
    found = sourcing.contract_lapse_cost(contracts, make(spark, "purchase_orders", orders * 2), suppliers, as_of)
    assert [tuple(r) for r in found.orderBy("supplier_id").collect()] == [
        ("S1", "One", 1, as_of, True, 42e6, 7_560_000.0, 9_240_000.0),
        ("S2", None, 1, D(2026, 5, 9), False, 0.0, 0.0, 0.0),
    ]


def test_cost_variance_from_prices(spark):
    suppliers = make(spark, "suppliers", [dict(supplier_id="S1", baseline_price_index=50.0), dict(supplier_id="S2", baseline_price_index=0.0)])
    orders = [order("P1", unit_price=60.0), order("P2", unit_price=45.0), order("P3", unit_price=None), order("P4", supplier_id="S2")]
    (found,) = portfolio.cost_variance_by_supplier(make(spark, "purchase_orders", orders), suppliers).collect()
    assert tuple(found) == ("S1", 2, pytest.approx(5.0), pytest.approx(20.0))


def test_alerts_arise_once_across_restarts(spark):
    scratch = tempfile.mkdtemp(prefix="alerts-test-")
    source, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    receipts = make(spark, "goods_receipts", [dict(receipt_id="R1", po_id="P1", warehouse_location="W")] * 2)
    orders = make(spark, "purchase_orders", [order("P1")] * 2)

    def arrive(name, *inspections):
        batch = [dict(inspection_id=i, receipt_id=r, defect_rate_pct=d) for i, r, d in inspections]
        make(spark, "quality_inspections", batch).coalesce(1).write.parquet(os.path.join(source, name))
        return rows(jobs.inspection_alerts_stream(spark, f"{source}/*", receipts, orders, out), "inspection_id", "po_id", "warehouse_location", "supplier_id")

    assert arrive("a", ("ok", "R1", 10.0), ("none", "R1", None)) == []
    first = ("bad", "P1", "W", "S1")
    assert arrive("b", ("bad", "R1", 10.1), ("bad", "R1", 10.1)) == [first]
    assert arrive("c", ("bad", "R1", 10.1), ("lost", "R9", 120.0)) == [first, ("lost", None, None, None)]


def test_running_means_without_any_resolved_communication(spark):
    scratch = tempfile.mkdtemp(prefix="empty-test-")
    make(spark, "communications", [dict(comm_id="C1", supplier_id="S1", resolved="No")]).write.parquet(f"{scratch}/in")
    assert jobs.response_time_stream(spark, f"{scratch}/in", f"{scratch}/out").collect() == []
