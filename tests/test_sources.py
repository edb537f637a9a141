"""Source helpers: date coercion, parameterised SQL, windows and paging."""

import pytest
from pyspark.sql import functions as F

from supplyscope.operators.engagement import channel_mix, filter_communications
from supplyscope.operators.scope import table_page
from supplyscope.sources.io import coerce_dates, read_table, sql_query
from tests.conftest import data_dir
from tests.tables import D, make


def test_dates_are_lenient_or_strict(spark):
    df = spark.createDataFrame([("2025-01-31",), ("31/01/2025",), (None,)], "d string")
    assert [r.d for r in coerce_dates(df, ["d"]).collect()] == [D(2025, 1, 31), None, None]
    with pytest.raises(Exception, match="bad date in d"):
        coerce_dates(df, ["d"], strict=True).collect()
    ok = spark.createDataFrame([("2025-01-31",), (None,)], "d string")
    assert [r.d for r in coerce_dates(ok, ["d"], strict=True).collect()] == [D(2025, 1, 31), None]


def test_sql_query_binds_parameters(spark):
    po = read_table(spark, data_dir("sf0.001"), "purchase_orders")
    got = sql_query(spark, {"purchase_orders": po}, "SELECT count(*) AS n FROM purchase_orders WHERE status = :s", {"s": "Pending"})
    assert got.collect()[0].n == po.where(F.col("status") == "Pending").count()


def test_communication_window_and_resolved_filter(spark):
    comm = make(spark, "communications", [
        dict(comm_id="1", supplier_id="S", comm_date=D(2025, 1, 1), channel="Email", resolved="Yes"),
        dict(comm_id="2", supplier_id="S", comm_date=D(2025, 2, 1), channel="Call", resolved="No"),
        dict(comm_id="3", supplier_id="S", comm_date=None, channel="Call", resolved="Yes"),
    ])
    assert filter_communications(comm).count() == 3
    assert [r.comm_id for r in filter_communications(comm, D(2025, 1, 1), D(2025, 1, 31)).collect()] == ["1"]
    assert filter_communications(comm, resolved_only=True).count() == 2
    mix = {r.channel: (r.n, r.pct) for r in channel_mix(comm, start=D(2025, 1, 1)).collect()}
    assert mix == {"Email": (1, 50.0), "Call": (1, 50.0)}


def test_table_page_filters_sorts_and_pages(spark):
    df = spark.range(25).withColumn("even", F.col("id") % 2 == 0)
    page = table_page(df, F.col("even"), [F.col("id").desc()], page=1, size=5).collect()
    assert [r.id for r in page] == [14, 12, 10, 8, 6]
    with pytest.raises(ValueError):
        table_page(df, None, ["id"], page=-1)
