"""Safety stock, spend cube and early risk warnings, worked out by hand or held to what they promise."""

import datetime as dt
import math
import statistics

from supplyscope import queries
from supplyscope.models.early_warning import early_risk_warning
from supplyscope.operators.quality import defect_heatmap
from supplyscope.operators.sourcing import safety_stock_plan, spend_cube
from tests.conftest import data_dir
from tests.tables import D, make, order


def test_safety_stock(spark):
    as_of = D(2026, 4, 9)

    def bought(name, ago, lead, quantity=10.0, **kw):
        day = as_of - dt.timedelta(days=ago)
        return order(name, order_date=day, actual=day + dt.timedelta(days=lead) if lead is not None else None, quantity=quantity, unit="kg", **kw)

    rows = [bought("a", 0, 4), bought("b", 0, 8), bought("c", 364, 6, None), bought("d", 9, 0, 30.0, status=None), bought("e", 9, None, 5.0, status="Pending")]
    ignored = [bought("f", 365, 50), bought("g", -1, 50), bought("h", 3, 50, status="Cancelled"), order("i", material_name="rare", order_date=as_of, actual=as_of + dt.timedelta(days=2))]
    (plan,) = safety_stock_plan(make(spark, "purchase_orders", rows + rows[:3] + ignored), as_of).collect()
    demand = [20.0, 35.0] + [0.0] * 363
    mean, sd, lead, lead_sd = statistics.mean(demand), statistics.stdev(demand), 6.0, 2.0
    stock = 1.645 * math.sqrt(lead * sd**2 + mean**2 * lead_sd**2)
    assert (plan.material_name, plan.unit) == ("part", "kg")
    assert all(math.isclose(x, y) for x, y in zip(plan[2:], (mean, sd, lead, lead_sd, stock, mean * lead + stock), strict=True))


def test_spend_cube(spark):
    sup = make(spark, "suppliers", [dict(supplier_id="S1", country="IN"), dict(supplier_id="S2", country="DE"), dict(supplier_id="S4", country=None)])
    rows = [
        order("a", "S1", D(2024, 5, 1), total_value=60.0), order("b", "S2", D(2024, 6, 1), total_value=60.0), order("c", "S2", D(2025, 6, 1), total_value=None),
        order("d", "S3", D(2025, 1, 1), total_value=30.0, category=None), order("e", "S4", None, total_value=50.0), order("f", "S1", D(2024, 1, 1), total_value=900.0, status="Cancelled"),
    ]
    found = spend_cube(make(spark, "purchase_orders", rows + rows[:2]), sup).collect()
    cells = {tuple(r[:4]): tuple(r[4:]) for r in found}
    assert len(cells) == len(found)
    assert cells["total", None, None, None] == (5, 200.0, 4, "S1", 30.0)
    assert cells["year", 2025, None, None] == (2, 30.0, 2, "S3", 100.0) and cells["year", None, None, None] == (1, 50.0, 1, "S4", 100.0)
    assert cells["country", None, None, None] == (2, 80.0, 2, "S4", 62.5)
    assert cells["year,country", 2025, None, "DE"] == (1, 0.0, 1, "S2", None)
    assert cells["year,category,country", 2024, "Packaging", "IN"] == (1, 60.0, 1, "S1", 100.0)
    for dimensions in {k[0] for k in cells}:
        assert sum(v[0] for k, v in cells.items() if k[0] == dimensions) == 5
    assert len({k[0] for k in cells}) == 8


def test_warnings_tell_risky_suppliers_and_ignore_late_quarters(spark, tmp_path):
    scores = queries.quarterly_risk_scores(spark, data_dir("sf0.01")).toPandas()
    found = early_risk_warning(spark.createDataFrame(scores), str(tmp_path / "a"), D(2025, 10, 1)).toPandas().set_index("supplier_id")
    assert found.high_probability.between(0, 1).all() and found.last_quarter.max() == D(2025, 4, 1)
    known = found.dropna(subset=["actual_label"])
    means = known.groupby(known.actual_label == "High").high_probability.mean()
    assert means[True] > means[False] + 0.1
    # Other outcomes in the two latest quarters change nothing but what is shown for comparison.
    late = scores.quarter >= D(2025, 7, 1)
    scores.loc[late, ["risk_label", "risk_score", "on_time_rate"]] = ["High", 99.0, 0.0]
    again = early_risk_warning(spark.createDataFrame(scores), str(tmp_path / "b"), D(2025, 10, 1)).toPandas().set_index("supplier_id")
    assert (again.high_probability - found.high_probability).abs().max() < 1e-6


def test_heatmap_ranks_undated_inspections_without_giving_them_a_month(spark):
    pairs = [("S1", None, 50.0), ("S2", D(2025, 1, 3), 20.0), ("S2", D(2025, 2, 3), 10.0), ("S3", D(2025, 3, 3), None), ("S4", D(2025, 4, 1), 1.0)]
    pairs = spark.createDataFrame(pairs, "supplier_id string, inspection_date date, defect_rate_pct double")
    sup = make(spark, "suppliers", [dict(supplier_id=f"S{k}", name=f"name {k}") for k in range(1, 5)])
    found = [tuple(r) for r in defect_heatmap(pairs, sup, k=2).collect()]
    assert found == [("name 1", "2025-01", 0.0), ("name 1", "2025-02", 0.0), ("name 2", "2025-01", 20.0), ("name 2", "2025-02", 10.0)]
