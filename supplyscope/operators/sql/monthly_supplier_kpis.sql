WITH o AS (
  SELECT *, date_trunc('month', order_date)::DATE AS month,
    status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL AS done
  FROM purchase_orders WHERE order_date IS NOT NULL
),
ok AS (
  SELECT supplier_id, month, count(*) AS n_orders,
    count(*) FILTER (WHERE done AND actual_delivery <= expected_delivery)::DOUBLE * 100::DOUBLE / nullif(count(*) FILTER (WHERE done), 0)::DOUBLE AS on_time_pct,
    avg(CASE WHEN done THEN (actual_delivery - order_date)::DOUBLE END) AS avg_lead_time
  FROM o GROUP BY supplier_id, month
),
dk AS (
  SELECT o.supplier_id, o.month, avg(qi.defect_rate_pct::DECIMAL(30,8))::DOUBLE AS avg_defect_rate
  FROM quality_inspections qi JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id JOIN o ON o.po_id = gr.po_id
  GROUP BY o.supplier_id, o.month
),
ck AS (
  SELECT supplier_id, date_trunc('month', comm_date)::DATE AS month,
    avg(CASE WHEN resolved = 'Yes' THEN response_time_hours::DECIMAL(30,8) END)::DOUBLE AS avg_response_hours
  FROM communications WHERE comm_date IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(ok.supplier_id, ck.supplier_id) AS supplier_id, coalesce(ok.month, ck.month) AS month,
  coalesce(ok.n_orders, 0)::BIGINT AS n_orders, ok.on_time_pct, ok.avg_lead_time, dk.avg_defect_rate, ck.avg_response_hours
FROM ok LEFT JOIN dk ON dk.supplier_id = ok.supplier_id AND dk.month = ok.month
FULL JOIN ck ON ck.supplier_id = ok.supplier_id AND ck.month = ok.month
ORDER BY 1, 2
