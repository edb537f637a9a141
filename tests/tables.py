"""Build small procurement tables with the declared schemas for unit tests."""

import datetime as dt

from supplyscope.sources.schemas import SCHEMAS

D = dt.date


def make(spark, table, rows):
    """Rows given as dicts; absent columns are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def order(po_id, supplier_id="S1", order_date=D(2025, 1, 1), expected=None, actual=None, status="Delivered", **kw):
    row = dict(
        po_id=po_id,
        supplier_id=supplier_id,
        material_name="part",
        category=kw.pop("category", "Packaging"),
        quantity=kw.pop("quantity", 100.0),
        unit_price=kw.pop("unit_price", 10.0),
        order_date=order_date,
        expected_delivery=expected,
        actual_delivery=actual,
        status=status,
    )
    row.update(kw)
    return row


def empty_tables(spark):
    return {t: make(spark, t, []) for t in SCHEMAS}
