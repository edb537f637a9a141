"""Streaming jobs: stop, add input, restart; the final result equals the batch report."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from supplyscope.operators import portfolio, risk
from supplyscope.sources import io
from supplyscope.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.tables import D, make, order


def _split_into_files(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` separate files, returned in arrival order."""
    paths = []
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_in_steps(spark, table, run):
    """Run ``run(source, out)`` after each of three arrivals of files into one folder."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    full = io.read_table(spark, data_dir("sf0.001"), table)
    staged = _split_into_files(spark, full, os.path.join(scratch, "staged"))
    result = None
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(src, f"{i}-{f}"))
        result = run(src, os.path.join(scratch, "out"))
    return full, result


def test_delivery_stats_stream_resumes_to_the_batch_result(spark):
    full, res = _stream_in_steps(spark, "purchase_orders", lambda s, o: jobs.delivery_stats_stream(spark, s, o, 1))
    expected = risk.supplier_delivery_stats(full)
    assert_same_rows(res.select(*expected.columns).collect(), expected.collect(), context="delivery_stats_stream")


def test_monthly_volume_stream_resumes_to_the_batch_result(spark):
    full, res = _stream_in_steps(spark, "purchase_orders", lambda s, o: jobs.monthly_order_volume_stream(spark, s, o, 1))
    assert_same_rows(res.collect(), portfolio.monthly_order_volume(full).collect(), context="monthly_order_volume_stream")


def test_response_time_stream_resumes_to_the_batch_result(spark):
    full, res = _stream_in_steps(spark, "communications", lambda s, o: jobs.response_time_stream(spark, s, o, 1))
    exp = (
        full.where((F.col("resolved") == "Yes") & F.col("response_time_hours").isNotNull())
        .groupBy("supplier_id").agg(F.count("*").alias("n_resolved"))
        .join(risk.supplier_response_time(full), "supplier_id")
    )
    assert_same_rows(res.select("supplier_id", "n_resolved", "response_time_avg_hours").collect(), exp.collect())


def test_order_ingest_quarantines_repeats_and_invalid_rows_across_restarts(spark):
    # Made-up orders: a valid one, its exact re-send, a re-used id, an unknown
    # supplier, a bad status and a missing required value.
    sup = make(spark, "suppliers", [dict(supplier_id="S1", name="One", category="MRO", country="IN")])
    first = [order("P1", expected=D(2025, 1, 5)), order("P2", expected=D(2025, 1, 5)), order("P3", supplier_id="NOPE", expected=D(2025, 1, 5))]
    second = [order("P1", expected=D(2025, 1, 5)), order("P2", expected=D(2025, 1, 9)), order("P4", status="shipped", expected=D(2025, 1, 5)),
              order("P5", quantity=None, expected=D(2025, 1, 5)), order("P6", expected=D(2025, 1, 5)), order("P6", expected=D(2025, 1, 5))]
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(scratch, "incoming")
    make(spark, "purchase_orders", first).coalesce(1).write.parquet(os.path.join(src, "a"))
    out = os.path.join(scratch, "out")
    jobs.orders_stream_ingest(spark, src + "/*", sup, out)
    make(spark, "purchase_orders", second).coalesce(1).write.parquet(os.path.join(src, "b"))
    split = {r.outcome: r.n_rows for r in jobs.orders_stream_ingest(spark, src + "/*", sup, out).collect()}
    again = {r.outcome: r.n_rows for r in jobs.orders_stream_ingest(spark, src + "/*", sup, out).collect()}
    one_go = {r.outcome: r.n_rows for r in jobs.orders_stream_ingest(spark, src + "/*", sup, os.path.join(scratch, "out2")).collect()}
    assert split == again == one_go
    assert split == {"stored": 3, "repeated": 3, "foreign_key": 1, "domain": 1, "not_null": 1}
    stored = {r.po_id for r in spark.read.parquet(os.path.join(out, "orders")).collect()}
    assert stored == {"P1", "P2", "P6"}


def test_ingest_sets_the_keys_of_repeats_apart_from_the_other_orders(spark, tmp_path):
    rows = [order(f"P{i}", expected=D(2025, 2, 1)) for i in range(20)] + [order("P3", expected=D(2025, 2, 1)), order("P7", expected=D(2025, 3, 1)), order(None)]
    make(spark, "purchase_orders", rows).coalesce(1).write.parquet(f"{tmp_path}/orders")
    found = jobs.orders_stream_ingest(spark, f"{tmp_path}/orders", make(spark, "suppliers", [{"supplier_id": "S1"}]), f"{tmp_path}/out")
    assert {r.outcome: r.n_rows for r in found.collect()} == {"stored": 20, "repeated": 2, "not_null": 1}
    assert {r.po_id for r in spark.read.parquet(f"{tmp_path}/out/repeated_keys").collect()} == {"P3", "P7"}


def test_keyed_result_snapshots_give_the_latest_row_per_key(spark):
    from supplyscope.streaming.tables import KeyedResult

    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "result")
    table = KeyedResult(spark, path, ["k"], snapshot_every=4)
    expected = {}
    for b in range(11):
        rows = [(f"k{(b * 3 + i) % 7}", float(b * 10 + i)) for i in range(3)]
        for k, v in rows:
            expected[k] = v
        table.write(spark.createDataFrame(rows, "k string, v double"), b)
    assert sorted(os.listdir(path + "_snapshots")) == ["upto=3", "upto=7"]
    assert {r.k: r.v for r in table.read().collect()} == expected
    table.write(spark.createDataFrame([("k0", -1.0)], "k string, v double"), 7)
    assert {r.k: r.v for r in table.read().collect()}["k0"] == expected["k0"]


def test_defect_windows_equal_a_plain_search_in_any_order_and_after_restarts(spark):
    rng = random.Random(8)
    po = [order(f"P{k}", f"S{k % 3}") for k in range(30)]
    gr = [dict(receipt_id=f"R{k}", po_id=f"P{k % 31}") for k in range(40)]  # P30 is unknown
    rows = []
    for k in range(300):
        day = None if k % 19 == 0 else D(2025, 1, 1) + dt.timedelta(days=rng.randrange(120))
        rate = None if k % 17 == 0 else rng.choice([4.0, 8.0, 20.0, 150.0 if k % 7 == 0 else 6.0])
        rows.append(dict(inspection_id=f"I{k}", receipt_id=f"R{rng.randrange(42)}", inspection_date=day, defect_rate_pct=rate))
    owners = {r["receipt_id"]: f"S{int(r['po_id'][1:]) % 3}" for r in gr if r["po_id"] != "P30"}
    counted = [(owners[r["receipt_id"]], r["inspection_date"], r["defect_rate_pct"]) for r in rows if r["receipt_id"] in owners and r["inspection_date"] and r["defect_rate_pct"] is not None]
    expected = {}
    for supplier, day, _ in counted:
        window = [rate for s, d, rate in counted if s == supplier and 0 <= (day - d).days < 30]
        if sum(window) / len(window) > 10 + 1e-9:
            expected[supplier, day] = len(window), round(sum(window) / len(window), 6)
    receipts, orders = make(spark, "goods_receipts", gr + gr[:5]), make(spark, "purchase_orders", po + po[:5])
    for seed in (1, 2):
        mixed = random.Random(seed).sample(rows, len(rows))
        scratch = tempfile.mkdtemp(prefix="windows-test-")
        source, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
        # Each part also sends some earlier inspections again.
        for k in range(3):
            part = mixed[k * 100 : k * 100 + 100] + mixed[: 10 * k]
            make(spark, "quality_inspections", part).repartition(2).write.parquet(os.path.join(source, f"part{k}"))
            found = jobs.supplier_defect_window_stream(spark, source + "/*", receipts, orders, out, max_files_per_trigger=1)
        assert {(r.supplier_id, r.window_end): (r.n_inspections, round(r.avg_defect_rate, 6)) for r in found.collect()} == expected
    assert 20 < len(expected) < len({x[:2] for x in counted})
