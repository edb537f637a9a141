"""Jobs that store tables: ingest with defaults, CSV round trip, quarantine."""

import os
import tempfile

from pyspark.sql import functions as F
from supplyscope.sources import io
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.tables import D, make


def test_ingest_adds_absent_defaults_keeps_nulls_and_replaces(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    src, dst = os.path.join(scratch, "raw"), os.path.join(scratch, "stored")
    raw_suppliers = spark.createDataFrame(
        [("S1", "One", "MRO", "IN", "2024-01-31"), ("S2", "Two", "MRO", "IN", "not a date")],
        "supplier_id string, name string, category string, country string, contract_start string",
    )
    raw_suppliers.write.parquet(io.table_path(src, "suppliers"))
    comm = spark.createDataFrame([("C1", "S1", "Email", "hi", None)], "comm_id string, supplier_id string, channel string, subject string, priority string")
    comm.write.parquet(io.table_path(src, "communications"))
    for t in ("purchase_orders", "goods_receipts", "quality_inspections", "contracts"):
        make(spark, t, []).write.parquet(io.table_path(src, t))
    for _ in range(2):
        counts = {r.table: r.n_rows for r in io.load_procurement_tables(spark, src, dst).collect()}
    assert counts == {"suppliers": 2, "communications": 1, "purchase_orders": 0, "goods_receipts": 0, "quality_inspections": 0, "contracts": 0}
    sup = spark.read.parquet(os.path.join(dst, "suppliers")).orderBy("supplier_id").collect()
    assert [r.contract_start for r in sup] == [D(2024, 1, 31), None]
    assert [(r.is_active, r.baseline_price_index) for r in sup] == [(1, 100.0), (1, 100.0)]
    c = spark.read.parquet(os.path.join(dst, "communications")).collect()[0]
    assert c.priority is None and c.resolved == "No"


def test_csv_export_round_trips_awkward_text(spark):
    scratch = tempfile.mkdtemp(prefix="csv-")
    # Made-up remarks with commas, quotes, line breaks and non-ASCII text.
    qi = make(spark, "quality_inspections", [
        dict(inspection_id="I1", receipt_id="R1", remarks='scratch, "deep"\nsecond line', inspection_date=D(2025, 3, 1)),
        dict(inspection_id="I2", receipt_id="R2", remarks="Überprüfung — ok", defect_rate_pct=1.5),
        dict(inspection_id="I3", receipt_id="R3", remarks=None),
        dict(inspection_id="I3", receipt_id="R3", remarks=None),
    ])
    tables = {"quality_inspections": qi}
    counts = io.export_tables_csv(spark, tables, scratch).collect()
    assert [(r.table, r.n_rows) for r in counts] == [("quality_inspections", 4)]
    back = io.read_csv_table(spark, os.path.join(scratch, "quality_inspections"), "quality_inspections")
    assert_same_rows(back.collect(), qi.collect())
    io.export_tables_csv(spark, tables, scratch)
    assert io.read_csv_table(spark, os.path.join(scratch, "quality_inspections"), "quality_inspections").count() == 4


def test_export_of_the_real_tables_reads_back_the_same_rows(spark):
    scratch = tempfile.mkdtemp(prefix="csv-real-")
    tables = io.read_tables(spark, data_dir("odd"), ["suppliers", "contracts"])
    io.export_tables_csv(spark, tables, scratch)
    for t, df in tables.items():
        back = io.read_csv_table(spark, os.path.join(scratch, t), t)
        # Empty text comes back as NULL; compare with that normalisation.
        norm = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns])
        assert_same_rows(back.collect(), norm.collect(), context=t)
