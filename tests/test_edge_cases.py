"""Hand-computed cases for the definitions that are easy to get wrong."""

import datetime as dt

import pytest

from supplyscope.functions import round_half_even
from supplyscope.operators import engagement, leadtime, portfolio, quality, risk
from supplyscope.operators.common import exact_percentiles
from supplyscope.operators.scope import Scope, completed, delivered, positive_lead, with_actual
from tests.tables import D, make, order

AS_OF = dt.date(2026, 4, 9)


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_half_even_rounding_matches_numpy(spark, places):
    import numpy as np

    vals = [81.25, 2.675, 0.125, -0.5, 1.5, 2.5, 1.005, 12.345, 99.995, 0.0, -2.675]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", places)).collect()]
    assert got == [float(np.round(v, places)) for v in vals]
    if places == 1:
        assert got[0] == 81.2


def test_on_time_on_the_expected_date_and_no_breach(spark):
    po = make(spark, "purchase_orders", [order("P1", expected=D(2025, 1, 10), actual=D(2025, 1, 10))])
    row = portfolio.order_delivery_facts(po).collect()[0]
    assert row.on_time is True and row.sla_breach is False and row.lead_time == 9 and row.delay_days == 0


def test_completed_variants_differ_on_dirty_rows(spark):
    po = make(
        spark,
        "purchase_orders",
        [
            order("same_day", expected=D(2025, 1, 5), actual=D(2025, 1, 1)),
            order("no_actual", expected=D(2025, 1, 5), actual=None),
            order("pending_with_date", expected=D(2025, 1, 5), actual=D(2025, 1, 4), status="Pending"),
        ],
    )

    def ids(df):
        return sorted(r.po_id for r in df.select("po_id").collect())

    assert ids(delivered(po)) == ["same_day"]
    assert ids(with_actual(po)) == ["pending_with_date", "same_day"]
    assert ids(positive_lead(po)) == ["pending_with_date"]
    assert ids(completed(po)) == []


def test_thirteen_of_sixteen_rounds_to_81_2(spark):
    rows = [order(f"P{i}", expected=D(2025, 1, 10), actual=D(2025, 1, 9 if i < 13 else 12)) for i in range(16)]
    po = make(spark, "purchase_orders", rows)
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="MRO", country="IN", is_active=1)])
    top = portfolio.top_on_time_suppliers(po, sup).collect()
    assert top[0].on_time_pct == 81.2 and top[0].meets_benchmark is False


def test_one_completed_order_gives_zero_spread_and_no_volatility_row(spark):
    po = make(spark, "purchase_orders", [order("P1", expected=D(2025, 1, 10), actual=D(2025, 1, 8))])
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="MRO", country="IN", is_active=1)])
    stats = risk.supplier_delivery_stats(po).collect()[0]
    assert stats.lead_time_variance == 0.0 and stats.on_time_rate == 100.0
    assert leadtime.lead_time_volatility(po, sup).count() == 0


def _tables(spark, sup_rows, po_rows=(), gr_rows=(), qi_rows=(), comm_rows=(), ct_rows=()):
    return (
        make(spark, "suppliers", sup_rows),
        make(spark, "purchase_orders", list(po_rows)),
        make(spark, "goods_receipts", list(gr_rows)),
        make(spark, "quality_inspections", list(qi_rows)),
        make(spark, "communications", list(comm_rows)),
        make(spark, "contracts", list(ct_rows)),
    )


def test_active_supplier_without_activity_gets_defaults_and_scores_26_9(spark):
    t = _tables(spark, [dict(supplier_id="S9", name="Idle", category="MRO", country="IN", is_active=1),
                        dict(supplier_id="S8", name="Gone", category="MRO", country="IN", is_active=0),
                        dict(supplier_id="S7", name="Unknown", category="MRO", country="IN", is_active=None)])
    feats = risk.supplier_features(*t)
    rows = risk.scored_features(feats).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.on_time_rate, r.avg_lead_time_days, r.lead_time_variance, r.sla_breach_count) == (50.0, 15.0, 5.0, 0)
    assert (r.avg_defect_rate, r.response_time_avg_hours, r.po_fulfillment_rate, r.contract_compliance) == (5.0, 24.0, 90.0, 0)
    assert r.risk_score == 26.9 and r.risk_label == "High"


@pytest.mark.parametrize(
    "on_time,defect,breaches,label",
    [(70.0, 10.0, 5, "Medium"), (90.0, 1.0, 0, "Medium"), (90.01, 2.99, 1, "Low"), (69.99, 0.0, 0, "High"), (95.0, 1.0, 6, "High")],
)
def test_risk_label_boundaries(spark, on_time, defect, breaches, label):
    df = spark.createDataFrame([(on_time, defect, breaches)], "on_time_rate double, avg_defect_rate double, sla_breach_count long")
    assert df.select(risk.risk_label_expr()).collect()[0][0] == label


def test_risk_score_is_clipped_to_100(spark):
    df = spark.createDataFrame(
        [(0.0, 30.0, 200.0, 0.0)], "on_time_rate double, avg_defect_rate double, response_time_avg_hours double, po_fulfillment_rate double"
    )
    assert df.select(risk.risk_score_expr()).collect()[0][0] == 100.0


def test_grades_at_the_limits(spark):
    qi = make(spark, "quality_inspections", [
        dict(inspection_id=str(i), receipt_id="R", defect_rate_pct=v, inspection_result="Pass")
        for i, v in enumerate([5.0, 5.01, 10.0, 10.01, None])
    ])
    got = [(r.grade, r.agrees) for r in quality.graded_inspections(qi).orderBy("inspection_id").collect()]
    assert got == [("Pass", True), ("Conditional", False), ("Conditional", False), ("Fail", False), (None, None)]


def test_response_sla_keeps_null_hours_in_the_denominator(spark):
    comm = make(spark, "communications", [
        dict(comm_id="1", supplier_id="S1", resolved="Yes", response_time_hours=24.0),
        dict(comm_id="2", supplier_id="S1", resolved="Yes", response_time_hours=25.0),
        dict(comm_id="3", supplier_id="S1", resolved="Yes", response_time_hours=None),
        dict(comm_id="4", supplier_id="S1", resolved="No", response_time_hours=1.0),
    ])
    r = engagement.response_sla(comm).collect()[0]
    assert r.sla_pct == 33.3 and r.n_resolved == 3 and abs(r.delta - (33.3 - 90)) < 1e-9


def test_contract_windows_at_0_30_31_90_91_days(spark):
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="MRO", country="IN", is_active=1)])
    ct = make(spark, "contracts", [
        dict(contract_id=f"C{d}", supplier_id="S1", start_date=D(2024, 1, 1), end_date=AS_OF + dt.timedelta(days=d), value_inr=5472704.4)
        for d in (0, 30, 31, 90, 91)
    ])
    po = make(spark, "purchase_orders", [])
    qi = make(spark, "quality_inspections", [])
    assert portfolio.executive_kpis(sup, po, qi, ct, as_of=AS_OF).collect()[0].expiring_contracts == 2
    assert [r.contract_id for r in engagement.contract_timeline(ct, sup, AS_OF).collect() if r.expiring_soon] == ["C30"]
    exp = engagement.expiring_contracts(ct, sup, AS_OF).collect()
    assert [r.contract_id for r in exp] == ["C0", "C30", "C31", "C90"]
    assert exp[0].value_text == "₹5,472,704" and [r.urgent for r in exp] == [True, True, False, False]


def test_interpolation_between_observed_months(spark):
    rows = [
        order("a", order_date=D(2025, 1, 1), actual=D(2025, 1, 11), expected=D(2025, 1, 20)),
        order("b", order_date=D(2025, 4, 1), actual=D(2025, 4, 17), expected=D(2025, 4, 20)),
    ]
    po = make(spark, "purchase_orders", rows)
    got = [(r.month.month, r.lead_time, r.is_filled) for r in leadtime.monthly_series_filled(po, 2).orderBy("month").collect()]
    assert got == [(1, 10.0, False), (2, 12.0, True), (3, 14.0, True), (4, 16.0, False)]


def test_eleven_observed_months_are_not_enough(spark):
    rows = [order(f"m{i}", order_date=D(2024, 1 + i, 1) if i < 12 else D(2025, i - 11, 1),
                  actual=D(2024, 1 + i, 9) if i < 12 else D(2025, i - 11, 9), expected=D(2026, 1, 1)) for i in range(0, 20, 2)]
    rows.append(order("extra", order_date=D(2025, 12, 1), actual=D(2025, 12, 5), expected=D(2026, 1, 1)))
    po = make(spark, "purchase_orders", rows)
    assert leadtime.monthly_observed(po).count() == 11
    assert leadtime.monthly_series_filled(po, 12).count() == 0


def test_suppliers_sharing_a_name_form_one_heatmap_row(spark):
    pairs = spark.createDataFrame(
        [("I1", "R1", D(2025, 1, 5), 4.0, "S1", "MRO", 1.0, 0), ("I2", "R2", D(2025, 1, 6), 6.0, "S2", "MRO", 1.0, 0)],
        "inspection_id string, receipt_id string, inspection_date date, defect_rate_pct double, supplier_id string, category string, quantity double, delay_days int",
    )
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="Twin", category="MRO", country="IN"),
                                    dict(supplier_id="S2", name="Twin", category="MRO", country="IN")])
    rows = quality.defect_heatmap(pairs, sup).collect()
    assert [(r.name, r.month, r.avg_defect_rate) for r in rows] == [("Twin", "2025-01", 5.0)]


def test_scope_without_orders_gives_zero_kpis_but_keeps_defects(spark):
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="MRO", country="IN", is_active=1)])
    po = make(spark, "purchase_orders", [order("P1", expected=D(2025, 1, 10), actual=D(2025, 1, 9))])
    qi = make(spark, "quality_inspections", [dict(inspection_id="I", receipt_id="R", defect_rate_pct=4.25)])
    ct = make(spark, "contracts", [])
    r = portfolio.executive_kpis(sup, po, qi, ct, Scope(category="Electronics"), AS_OF).collect()[0]
    assert (r.on_time_pct, r.avg_lead_time, r.avg_defect_rate, r.open_orders) == (0.0, 0.0, 4.2, 0)


def test_exact_percentiles_match_linear_interpolation(spark):
    import numpy as np

    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = exact_percentiles(df, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}).collect()[0]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p90", 0.9)):
        assert abs(got[name] - float(np.percentile(vals, p * 100))) < 1e-12


def test_lead_time_distribution_whiskers_and_outliers(spark):
    leads = [1, 2, 2, 3, 3, 3, 4, 4, 5, 30]
    po = make(spark, "purchase_orders", [
        order(f"P{i}", order_date=D(2025, 1, 1), actual=D(2025, 1, 1) + dt.timedelta(days=v), expected=D(2025, 2, 1), category="MRO")
        for i, v in enumerate(leads)
    ])
    r = leadtime.lead_time_distribution(po).collect()[0]
    assert (r.n, r.q1, r.median, r.q3) == (10, 2.25, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 5.0, 1)


def test_volatility_falls_back_to_all_orders_when_category_has_none(spark):
    rows = [order(f"P{i}", supplier_id="S1", category="MRO", actual=D(2025, 1, 2 + 3 * i), expected=D(2025, 2, 1)) for i in range(3)]
    po = make(spark, "purchase_orders", rows)
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="Electronics", country="IN")])
    got = leadtime.lead_time_volatility(po, sup, category="Electronics").collect()
    assert len(got) == 1 and got[0].lt_variance == 3.0
    assert leadtime.lead_time_volatility(po, sup, category="MRO").count() == 0


def test_seasonality_counts_null_dates_as_other(spark):
    po = make(spark, "purchase_orders", [order("a", order_date=D(2024, 7, 1)), order("b", order_date=D(2024, 8, 1)),
                                         order("c", order_date=None), order("d", order_date=D(2024, 1, 1))])
    r = portfolio.seasonality_ratio(po).collect()[0]
    assert (r.peak_n, r.other_avg, r.ratio) == (2, 2 / 3, 2.0)


def test_dense_codes_rank_distinct_values_in_order(spark):
    from pyspark.sql import functions as F

    from supplyscope.operators.common import dense_codes

    df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 3001).alias("k")).repartition(13)
    got = {r.k: r.code for r in dense_codes(df, "k").collect()}
    keys = sorted(got)
    assert [got[k] for k in keys] == list(range(len(keys))) and len(keys) == 3001
