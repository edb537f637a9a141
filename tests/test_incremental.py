"""A risk table kept up to date from new rows equals a full computation, however the rows arrive."""

import pytest
from pyspark.sql import functions as F

from supplyscope.operators import risk
from supplyscope.plans import incremental
from supplyscope.sources import io
from supplyscope.sources.schemas import TABLES
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.tables import D, make, order


def in_full(tables):
    return risk.scored_features(risk.supplier_features(*(tables[t] for t in TABLES))).collect()


def rows_of(df):
    return {r.supplier_id: r for r in df.collect()}


def test_rows_may_arrive_before_those_they_refer_to(spark, tmp_path):
    inspection = make(spark, "quality_inspections", [dict(inspection_id="Q1", receipt_id="R1", defect_rate_pct=4.0)])
    receipt = make(spark, "goods_receipts", [dict(receipt_id="R1", po_id="P1", received_quantity=80.0)])
    late = order("P1", "S1", D(2025, 1, 1), D(2025, 1, 8), D(2025, 1, 11))
    supplier = dict(supplier_id="S1", name="One", category="MRO", is_active=1)

    def take(name, **rows):
        return rows_of(incremental.take_in(spark, name, rows, str(tmp_path)))

    assert take("monday", quality_inspections=inspection) == {}
    first = take("tuesday", suppliers=make(spark, "suppliers", [supplier, {**supplier, "supplier_id": "S2", "is_active": 0}]))
    assert (first["S1"].on_time_rate, first["S1"].lead_time_variance, first["S1"].avg_defect_rate) == (50.0, 5.0, 5.0)
    assert set(first) == {"S1"}
    assert take("wednesday", purchase_orders=make(spark, "purchase_orders", [late]))["S1"].avg_defect_rate == 5.0
    whole = take("thursday", goods_receipts=receipt)["S1"]
    assert (whole.on_time_rate, whole.avg_lead_time_days, whole.lead_time_variance, whole.sla_breach_count) == (0.0, 10.0, 0.0, 1)
    assert (whole.avg_defect_rate, whole.po_fulfillment_rate, whole.response_time_avg_hours) == (4.0, 80.0, 24.0)
    # 100 - (0.3 * 0 + 0.3 * 80 + 0.2 * 88 + 0.2 * 80)
    assert (whole.risk_score, whole.risk_label, whole.contract_compliance) == (42.4, "High", 0)
    # A copy of the inspection, and another one of the same receipt, count once each.
    more = make(spark, "quality_inspections", [dict(inspection_id="Q1", receipt_id="R1", defect_rate_pct=4.0), dict(inspection_id="Q2", receipt_id="R1", defect_rate_pct=10.0)])
    assert take("friday", quality_inspections=more)["S1"].avg_defect_rate == 6.0


@pytest.mark.parametrize("parts", [1, 4])
def test_equals_a_full_computation_after_each_increment(spark, tmp_path, parts):
    tables = io.read_tables(spark, data_dir("odd"))
    # Rows are numbered, so that copies of one row arrive in different increments.
    numbered = {t: spark.createDataFrame([(*r, k) for k, r in enumerate(df.collect())], df.schema.add("number", "long")) for t, df in tables.items()}
    for part in range(parts):
        rows = {t: df.where(F.col("number") % parts == part).drop("number") for t, df in numbered.items()}
        found = incremental.take_in(spark, f"part {part}", rows, str(tmp_path)).collect()
        assert_same_rows(found, in_full({t: df.where(F.col("number") % parts <= part) for t, df in numbered.items()}))
    assert len(found) > 10


def test_an_increment_counts_once(spark, tmp_path, monkeypatch):
    tables = io.read_tables(spark, data_dir("odd"))
    halves = [{t: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == k) for t, df in tables.items()} for k in (0, 1)]
    before = incremental.take_in(spark, "first", halves[0], str(tmp_path)).collect()

    def stop(*args):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "publish", stop)
        with pytest.raises(RuntimeError):
            incremental.take_in(spark, "second", halves[1], str(tmp_path))
    assert_same_rows(incremental.published(spark, str(tmp_path), "supplier_risk").collect(), before)
    incremental.take_in(spark, "second", halves[1], str(tmp_path))
    again = incremental.take_in(spark, "first", halves[0], str(tmp_path)).collect()
    assert_same_rows(again, in_full(tables))
