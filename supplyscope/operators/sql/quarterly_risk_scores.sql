WITH po AS (SELECT *, date_trunc('quarter', order_date)::DATE AS quarter FROM purchase_orders WHERE order_date IS NOT NULL),
base AS (
  SELECT po.supplier_id, po.quarter, count(*) AS n_orders FROM po
  WHERE po.supplier_id IN (SELECT supplier_id FROM suppliers WHERE is_active = 1)
  GROUP BY 1, 2
),
d AS (
  SELECT supplier_id, quarter,
    round_even(count(*) FILTER (WHERE actual_delivery <= expected_delivery)::DOUBLE * 100::DOUBLE / count(*)::DOUBLE * 100::DOUBLE, 0) / 100::DOUBLE AS on_time_rate,
    count(*) FILTER (WHERE actual_delivery > expected_delivery) AS sla_breach_count
  FROM po WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL GROUP BY 1, 2
),
q AS (
  SELECT po.supplier_id, po.quarter, round_even(avg(qi.defect_rate_pct::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS avg_defect_rate
  FROM quality_inspections qi JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id JOIN po ON po.po_id = gr.po_id
  GROUP BY 1, 2
),
r AS (
  SELECT supplier_id, date_trunc('quarter', comm_date)::DATE AS quarter,
    round_even(avg(response_time_hours::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS resp
  FROM communications WHERE comm_date IS NOT NULL AND resolved = 'Yes' AND response_time_hours IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT po.supplier_id, po.quarter,
    round_even(avg(CASE WHEN gr.received_quantity IS NULL OR po.quantity IS NULL OR po.quantity = 0 THEN NULL
        ELSE least(greatest(gr.received_quantity * 100::DOUBLE / po.quantity, 0::DOUBLE), 100::DOUBLE) END::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS ful
  FROM goods_receipts gr JOIN po ON po.po_id = gr.po_id GROUP BY 1, 2
),
feat AS (
  SELECT b.supplier_id, b.quarter, b.n_orders,
    coalesce(d.on_time_rate, 50.0)::DOUBLE AS on_time_rate,
    coalesce(d.sla_breach_count, 0) AS sla_breach_count,
    coalesce(q.avg_defect_rate, 5.0)::DOUBLE AS avg_defect_rate,
    coalesce(r.resp, 24.0)::DOUBLE AS response_time_avg_hours,
    coalesce(f.ful, 90.0)::DOUBLE AS po_fulfillment_rate
  FROM base b
  LEFT JOIN d ON d.supplier_id = b.supplier_id AND d.quarter = b.quarter
  LEFT JOIN q ON q.supplier_id = b.supplier_id AND q.quarter = b.quarter
  LEFT JOIN r ON r.supplier_id = b.supplier_id AND r.quarter = b.quarter
  LEFT JOIN f ON f.supplier_id = b.supplier_id AND f.quarter = b.quarter
)
SELECT supplier_id, quarter, n_orders::BIGINT AS n_orders, on_time_rate, avg_defect_rate,
  round_even(least(greatest(100::DOUBLE - (
      0.3::DOUBLE * on_time_rate
    + 0.3::DOUBLE * (100::DOUBLE - 5::DOUBLE * avg_defect_rate)
    + 0.2::DOUBLE * greatest(0::DOUBLE, 100::DOUBLE - 0.5::DOUBLE * response_time_avg_hours)
    + 0.2::DOUBLE * po_fulfillment_rate), 0::DOUBLE), 100::DOUBLE) * 100::DOUBLE, 0) / 100::DOUBLE AS risk_score,
  CASE WHEN on_time_rate < 70 OR avg_defect_rate > 10 OR sla_breach_count > 5 THEN 'High'
       WHEN on_time_rate > 90 AND avg_defect_rate < 3 AND sla_breach_count <= 1 THEN 'Low'
       ELSE 'Medium' END AS risk_label
FROM feat ORDER BY 1, 2
