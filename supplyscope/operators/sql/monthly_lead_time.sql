SELECT p.supplier_id, coalesce(s.name, p.supplier_id) AS name, p.month, p.lead_time
FROM (SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, avg((actual_delivery - order_date)::DOUBLE) AS lead_time
      FROM {_positive_lead} GROUP BY 1, 2) p
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
ORDER BY 1, 3
