SELECT po.supplier_id, po.category, po.order_date,
  (po.unit_price - s.baseline_price_index) / s.baseline_price_index * 100::DOUBLE AS cost_variance_pct
FROM purchase_orders po JOIN suppliers s ON s.supplier_id = po.supplier_id
WHERE po.unit_price IS NOT NULL AND s.baseline_price_index IS NOT NULL AND s.baseline_price_index <> 0
