SELECT gr.receipt_id, gr.po_id, po.supplier_id, s.name AS supplier_name, gr.received_date, qi.defect_rate_pct,
  CASE WHEN po.quantity = 0 THEN NULL ELSE round_even(gr.received_quantity / po.quantity * 10000::DOUBLE, 0) / 10000::DOUBLE END AS fulfillment_ratio,
  (gr.received_date - po.expected_delivery)::INTEGER AS delivery_delay_days,
  CASE WHEN s.baseline_price_index = 0 THEN NULL
       ELSE round_even((po.unit_price - s.baseline_price_index) / s.baseline_price_index * 10000::DOUBLE, 0) / 10000::DOUBLE END AS unit_price_vs_baseline
FROM goods_receipts gr
JOIN quality_inspections qi ON qi.receipt_id = gr.receipt_id
JOIN purchase_orders po ON po.po_id = gr.po_id
JOIN suppliers s ON s.supplier_id = po.supplier_id
