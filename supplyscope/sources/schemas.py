"""Declared schemas and constraints of the six procurement tables.

The first column of every table is its key. Constraints are declarations,
not guarantees: the validation operators count and quarantine the rows that
break them instead of trusting the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, I = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", S), ("name", S), ("category", S), ("country", S), ("city", S),
        ("contact_email", S), ("contact_phone", S), ("contract_start", DT), ("contract_end", DT),
        ("payment_terms", S), ("baseline_price_index", D), ("is_active", I),
    ),
    "purchase_orders": _schema(
        ("po_id", S), ("supplier_id", S), ("material_name", S), ("category", S), ("quantity", D),
        ("unit", S), ("unit_price", D), ("total_value", D), ("order_date", DT),
        ("expected_delivery", DT), ("actual_delivery", DT), ("status", S),
    ),
    "goods_receipts": _schema(
        ("receipt_id", S), ("po_id", S), ("received_date", DT), ("received_quantity", D),
        ("condition", S), ("warehouse_location", S), ("received_by", S),
    ),
    "quality_inspections": _schema(
        ("inspection_id", S), ("receipt_id", S), ("inspection_date", DT), ("inspector_name", S),
        ("defect_rate_pct", D), ("defect_type", S), ("inspection_result", S), ("remarks", S),
    ),
    "communications": _schema(
        ("comm_id", S), ("supplier_id", S), ("comm_date", DT), ("channel", S), ("subject", S),
        ("priority", S), ("response_time_hours", D), ("resolved", S),
    ),
    "contracts": _schema(
        ("contract_id", S), ("supplier_id", S), ("start_date", DT), ("end_date", DT),
        ("value_inr", D), ("sla_lead_time_days", I), ("sla_defect_limit_pct", D),
        ("penalty_clause", S), ("renewal_status", S),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Defaults the schema declares for optional columns; applied only when the
# column is absent from the input, never to explicit NULLs.
DEFAULTS: dict[str, dict[str, object]] = {
    "suppliers": {"baseline_price_index": 100.0, "is_active": 1},
    "purchase_orders": {"unit": "units"},
    "communications": {"priority": "Normal", "resolved": "No"},
    "contracts": {"sla_defect_limit_pct": 5.0},
}

# Columns declared NOT NULL (the key first).
REQUIRED: dict[str, tuple[str, ...]] = {
    "suppliers": ("supplier_id", "name", "category", "country"),
    "purchase_orders": (
        "po_id", "supplier_id", "material_name", "quantity", "unit_price",
        "order_date", "expected_delivery", "status",
    ),
    "goods_receipts": ("receipt_id", "po_id", "received_date", "received_quantity", "condition"),
    "quality_inspections": (
        "inspection_id", "receipt_id", "inspection_date", "inspector_name",
        "defect_rate_pct", "inspection_result",
    ),
    "communications": ("comm_id", "supplier_id", "comm_date", "channel", "subject", "resolved"),
    "contracts": (
        "contract_id", "supplier_id", "start_date", "end_date", "value_inr",
        "sla_lead_time_days", "renewal_status",
    ),
}

# Allowed values of the enumerated columns (exact text).
ORDER_STATUSES = ("Pending", "Delivered", "Delayed", "Cancelled")
RECEIPT_CONDITIONS = ("Accepted", "Rejected", "Partial")
INSPECTION_RESULTS = ("Pass", "Fail", "Conditional")
CHANNELS = ("Email", "Call", "Meeting", "Portal")
PRIORITIES = ("Low", "Normal", "High", "Critical")
RESOLVED_VALUES = ("Yes", "No")
RENEWAL_STATUSES = ("Active", "Expired", "Renewed", "Under Review")
CATEGORIES = ("Raw Materials", "Packaging", "Electronics", "Logistics", "MRO")

DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "purchase_orders": {"status": ORDER_STATUSES},
    "goods_receipts": {"condition": RECEIPT_CONDITIONS},
    "quality_inspections": {"inspection_result": INSPECTION_RESULTS},
    "communications": {"channel": CHANNELS, "priority": PRIORITIES, "resolved": RESOLVED_VALUES},
    "contracts": {"renewal_status": RENEWAL_STATUSES},
}

# Inclusive numeric ranges.
RANGES: dict[str, dict[str, tuple[float, float]]] = {
    "quality_inspections": {"defect_rate_pct": (0.0, 100.0)},
}

# (child table, child column, parent table, parent key)
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("goods_receipts", "po_id", "purchase_orders", "po_id"),
    ("quality_inspections", "receipt_id", "goods_receipts", "receipt_id"),
    ("communications", "supplier_id", "suppliers", "supplier_id"),
    ("contracts", "supplier_id", "suppliers", "supplier_id"),
)


def key_of(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]
