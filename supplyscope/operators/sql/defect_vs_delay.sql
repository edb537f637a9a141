SELECT qi.inspection_id, qi.receipt_id, qi.inspection_date, qi.defect_rate_pct, po.supplier_id, po.category, po.quantity,
  (po.actual_delivery - po.expected_delivery)::INTEGER AS delay_days
FROM {_scoped_inspections} qi
JOIN goods_receipts gr ON gr.receipt_id = qi.receipt_id
JOIN purchase_orders po ON po.po_id = gr.po_id
WHERE po.expected_delivery IS NOT NULL AND po.actual_delivery IS NOT NULL
