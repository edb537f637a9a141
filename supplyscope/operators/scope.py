"""Dashboard scope and the order selections every KPI starts from.

"Completed" has several meanings across the KPIs; each variant below is one
named selection so a report cannot silently pick the wrong one:

- ``delivered``: status exactly Delivered or Delayed and an actual date.
- ``with_actual``: any status with an actual delivery date.
- ``positive_lead``: actual and order dates present and lead time > 0.
- ``completed``: ``delivered`` and ``positive_lead`` together.
- ``closed_status``: status exactly Delivered or Delayed, dates not consulted.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions import as_date, date_lit, days_between

CLOSED = ("Delivered", "Delayed")


@dataclass(frozen=True)
class Scope:
    """Inclusive order-date bounds and an optional order category ('All' = any)."""

    start: _dt.date | str | None = None
    end: _dt.date | str | None = None
    category: str | None = None

    @property
    def category_filter(self) -> str | None:
        return None if self.category in (None, "All") else self.category


def date_window(col: Column | str, start=None, end=None) -> Column:
    """start <= col <= end for the bounds given; TRUE when neither is given."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= date_lit(as_date(start)))
    if end is not None:
        cond = cond & (c <= date_lit(as_date(end)))
    return cond


def orders_in_scope(po: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Orders inside the scope; every column and repeated row kept as is."""
    scope = scope or Scope()
    cond = date_window("order_date", scope.start, scope.end)
    if scope.category_filter is not None:
        cond = cond & (F.col("category") == F.lit(scope.category_filter))
    return po.where(cond)


def lead_time() -> Column:
    return days_between("actual_delivery", "order_date")


def closed_status() -> Column:
    return F.col("status").isin(*CLOSED)


def delivered(po: DataFrame) -> DataFrame:
    return po.where(closed_status() & F.col("actual_delivery").isNotNull())


def with_actual(po: DataFrame) -> DataFrame:
    return po.where(F.col("actual_delivery").isNotNull())


def positive_lead(po: DataFrame) -> DataFrame:
    return po.where(F.col("actual_delivery").isNotNull() & F.col("order_date").isNotNull() & (lead_time() > 0))


def completed(po: DataFrame) -> DataFrame:
    return positive_lead(po.where(closed_status()))


def inspections_in_scope(qi: DataFrame, gr: DataFrame, po_scoped: DataFrame) -> DataFrame:
    """Inspections whose receipt belongs to an order of ``po_scoped``.

    Two semi-joins: each inspection row appears at most once whatever the
    number of matching receipts or orders, and repeated rows stay repeated.
    """
    receipts = gr.select("receipt_id", "po_id").join(po_scoped.select("po_id"), "po_id", "left_semi")
    return qi.join(receipts.select("receipt_id"), "receipt_id", "left_semi")


def table_page(df: DataFrame, where: Column | None, order: list[Column | str], page: int = 0, size: int = 10) -> DataFrame:
    """One page of a filtered, sorted result (zero-based page number)."""
    if page < 0 or size < 1:
        raise ValueError("page must be >= 0 and size >= 1")
    out = df if where is None else df.where(where)
    return out.orderBy(*order).offset(page * size).limit(size)
