"""Saved models score new rows; forecasts are tested on months they have not seen."""

import datetime as dt

from supplyscope import queries
from supplyscope.plans import model_jobs
from supplyscope.sources import io
from tests.tables import D, make, order
from tests.conftest import data_dir


def history(supplier, lead, n, start=D(2024, 1, 1), **kw):
    days = [start + dt.timedelta(days=7 * k) for k in range(n)]
    return [order(f"{supplier}-{d}", supplier, d, d + dt.timedelta(days=lead), d + dt.timedelta(days=lead + k % 3), **kw) for k, d in enumerate(days)]


def months(supplier, leads, first=(2023, 1)):
    """One completed order a month with the given lead time; None leaves the month out."""
    rows = []
    for k, lead in enumerate(leads):
        if lead is not None:
            year, month = divmod(first[0] * 12 + first[1] - 1 + k, 12)
            day = D(year, month + 1, 5)
            rows.append(order(f"{supplier}-{k}", supplier, day, day, day + dt.timedelta(days=lead)))
    return rows


def test_backtest_never_sees_the_held_out_months(spark, tmp_path):
    known = [20, 24, 19, 25, 21, 23, 20, 26, 22, 24, 19, 25, 21, 22, 24, 20]
    cases = {"same": (23, 21, 24), "above": (123, 121, 124), "below": (3, 1, 4)}
    rows = [r for name, last in cases.items() for r in months(name, [*known, *last])]
    rows += months("gap", [*known, None, None, None, None, 22, None, 24]) + months("short", known[:13]) + months("new", [5, 7])
    po = make(spark, "purchase_orders", rows)
    found = {r.supplier_id: r for r in model_jobs.lead_time_forecast_backtest(spark, po, str(tmp_path)).collect()}
    same, above, below = found["same"], found["above"], found["below"]
    assert (same.outcome, same.n_train_months, same.n_test_months) == ("forecast", 16, 3)
    # With one forecast for all three, errors on either side of it add up to the distance between the values.
    assert abs(above.mae + below.mae - 120) < 1e-9 and above.n_in_bounds == below.n_in_bounds == 0
    assert abs(same.naive_mae - (3 + 1 + 4) / 3) < 1e-9
    assert (found["gap"].outcome, found["gap"].n_train_months, found["gap"].n_test_months) == ("forecast", 16, 2)
    assert abs(found["gap"].naive_mae - 3) < 1e-9
    assert (found["short"].outcome, found["short"].n_train_months, found["short"].mae, found["short"].n_in_bounds) == ("too_short", 10, None, None)
    assert (found["new"].n_train_months, found["new"].n_test_months, found["new"].naive_mae) == (0, 2, None)


def test_backtest_of_generated_orders(spark, tmp_path):
    po = io.read_table(spark, data_dir("sf0.01"), "purchase_orders")
    rows = model_jobs.lead_time_forecast_backtest(spark, po, str(tmp_path)).toPandas()
    long = rows[rows.n_train_months >= 12]
    assert (long.outcome == "forecast").mean() > 0.5
    forecast = long[long.outcome == "forecast"]
    assert forecast.mae.median() <= 2 * forecast.naive_mae.median()


def test_forecast_reads_orders_only_and_reports_suppliers_left_out(spark, tmp_path):
    steady = [12, 14, 11, 15, 13, 12, 16, 14, 12, 13, 15, 11, 14, 12]
    po = make(spark, "purchase_orders", months("long", steady) + months("brief", [9, 8, 7]))
    po.write.parquet(io.table_path(str(tmp_path), "purchase_orders"))
    assert {r.supplier_id for r in queries.lead_time_forecast(spark, str(tmp_path)).collect()} == {"long"}
    (failure,) = queries.lead_time_forecast_failures(spark, str(tmp_path)).collect()
    assert failure.supplier_id == "brief" and "12 months" in failure.reason
