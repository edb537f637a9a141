WITH t AS (
  SELECT po.supplier_id, po.order_date, qi.defect_rate_pct
  FROM quality_inspections qi
  JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id
  JOIN purchase_orders po ON po.po_id = gr.po_id
  WHERE qi.defect_rate_pct IS NOT NULL AND po.order_date IS NOT NULL
),
m AS (
  SELECT t.supplier_id, t.defect_rate_pct,
    (SELECT min(c.sla_defect_limit_pct) FROM contracts c
     WHERE c.supplier_id = t.supplier_id AND c.start_date IS NOT NULL AND c.end_date IS NOT NULL
       AND c.sla_defect_limit_pct IS NOT NULL AND t.order_date BETWEEN c.start_date AND c.end_date) AS lim
  FROM t
)
SELECT supplier_id, count(*)::BIGINT AS n_inspections_under_limit,
  count(*) FILTER (WHERE defect_rate_pct <= lim)::BIGINT AS n_within_limit,
  count(*) FILTER (WHERE defect_rate_pct <= lim)::DOUBLE * 100::DOUBLE / count(*)::DOUBLE AS defect_compliance_pct
FROM m WHERE lim IS NOT NULL GROUP BY 1 ORDER BY 1
