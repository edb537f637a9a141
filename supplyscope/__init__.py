"""supplyscope: procurement analytics on Spark.

Validated ingest of supplier, order, receipt, inspection, communication and
contract tables; delivery, quality, responsiveness and contract KPIs;
supplier risk scoring; lead-time regression and forecasting; and anomaly
detection on goods receipts. Everything is a DataFrame transformation or
an MLlib / pandas-on-Arrow job that Spark partitions and schedules.
"""

__version__ = "0.1.0"
