WITH m AS (
  SELECT supplier_id, avg(response_time_hours::DECIMAL(30,8))::DOUBLE AS mean
  FROM communications WHERE resolved = 'Yes' AND response_time_hours IS NOT NULL
  GROUP BY supplier_id ORDER BY mean DESC, supplier_id LIMIT 10
)
SELECT m.supplier_id, s.name, round_even(m.mean * 10::DOUBLE, 0) / 10::DOUBLE AS response_time_hours, m.mean > 24 AS over_sla
FROM m LEFT JOIN suppliers s ON s.supplier_id = m.supplier_id
ORDER BY response_time_hours, m.supplier_id
