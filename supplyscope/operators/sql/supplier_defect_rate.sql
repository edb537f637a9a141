SELECT po.supplier_id,
  round_even(avg(qi.defect_rate_pct::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS avg_defect_rate
FROM quality_inspections qi
JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id
JOIN purchase_orders po ON po.po_id = gr.po_id
WHERE po.supplier_id IS NOT NULL
GROUP BY po.supplier_id ORDER BY 1
