SELECT c.contract_id, s.name, c.start_date, c.end_date, c.renewal_status,
  (c.end_date - DATE '2026-04-09')::INTEGER AS days_to_expiry,
  (c.end_date - DATE '2026-04-09') > 0 AND (c.end_date - DATE '2026-04-09') <= 30 AS expiring_soon
FROM contracts c LEFT JOIN suppliers s ON s.supplier_id = c.supplier_id
WHERE c.start_date IS NOT NULL AND c.end_date IS NOT NULL
ORDER BY c.end_date, c.contract_id
