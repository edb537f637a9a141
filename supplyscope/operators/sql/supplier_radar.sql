SELECT s.supplier_id,
  s.on_time_rate AS delivery,
  greatest(0::DOUBLE, 100::DOUBLE - 5::DOUBLE * s.avg_defect_rate) AS quality,
  least(greatest(100::DOUBLE - 1.5::DOUBLE * coalesce(h.hours, 48::DOUBLE), 0::DOUBLE), 100::DOUBLE) AS responsiveness,
  least(greatest(100::DOUBLE - abs(s.risk_score - 50::DOUBLE), 0::DOUBLE), 100::DOUBLE) AS cost_compliance,
  CASE WHEN f.ordered > 0 THEN least(100::DOUBLE, 100::DOUBLE * coalesce(f.received, 0::DOUBLE) / f.ordered) ELSE 90::DOUBLE END AS fulfillment
FROM {_scored} s
LEFT JOIN (SELECT supplier_id, avg(response_time_hours::DECIMAL(30,8))::DOUBLE AS hours FROM communications
           WHERE resolved = 'Yes' AND response_time_hours IS NOT NULL GROUP BY supplier_id) h ON h.supplier_id = s.supplier_id
LEFT JOIN (SELECT po.supplier_id, sum(gr.received_quantity::DECIMAL(30,8))::DOUBLE AS received,
                  sum(po.quantity::DECIMAL(30,8))::DOUBLE AS ordered
           FROM goods_receipts gr JOIN purchase_orders po ON po.po_id = gr.po_id GROUP BY po.supplier_id) f
  ON f.supplier_id = s.supplier_id
ORDER BY s.supplier_id
