SELECT po.supplier_id, count(*)::BIGINT AS n_inspections,
  count(*) FILTER (WHERE qi.inspection_result = 'Fail')::BIGINT AS n_failed,
  count(*) FILTER (WHERE qi.inspection_result = 'Fail')::DOUBLE * 100::DOUBLE / count(*)::DOUBLE AS failure_rate_pct
FROM quality_inspections qi
JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id
JOIN purchase_orders po ON po.po_id = gr.po_id
WHERE po.supplier_id IS NOT NULL
GROUP BY 1 ORDER BY 1
