"""Reports built on a model run follow the input files."""

from pyspark.sql import functions as F

from supplyscope import queries
from supplyscope.sources import io
from supplyscope.sources.schemas import TABLES
from tests.conftest import data_dir


def test_forecast_follows_a_replaced_table(spark, tmp_path):
    root, source = str(tmp_path), data_dir("sf0.001")
    for table in TABLES:
        spark.read.parquet(io.table_path(source, table)).write.parquet(io.table_path(root, table))
    before = {r.supplier_id for r in queries.lead_time_forecast(spark, root).collect()}
    orders = spark.read.parquet(io.table_path(source, "purchase_orders"))
    one = min(before)
    orders.where(F.col("supplier_id") == one).write.mode("overwrite").parquet(io.table_path(root, "purchase_orders"))
    assert len(before) > 1
    assert {r.supplier_id for r in queries.lead_time_forecast(spark, root).collect()} == {one}
