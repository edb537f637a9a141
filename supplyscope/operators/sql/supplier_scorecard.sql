SELECT s.supplier_id, s.name, s.category, sp.country, s.on_time_rate, s.avg_defect_rate,
  coalesce(round_even(l.lead * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) AS avg_lead_time,
  s.risk_score, s.risk_label
FROM {_scored} s
LEFT JOIN suppliers sp ON sp.supplier_id = s.supplier_id
LEFT JOIN (SELECT supplier_id, avg((actual_delivery - order_date)::DOUBLE) AS lead
           FROM purchase_orders WHERE actual_delivery IS NOT NULL GROUP BY supplier_id) l ON l.supplier_id = s.supplier_id
ORDER BY s.supplier_id
