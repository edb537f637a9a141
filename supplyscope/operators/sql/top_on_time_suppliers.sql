WITH r AS (
  SELECT supplier_id,
    round_even(count(*) FILTER (WHERE actual_delivery <= expected_delivery)::DOUBLE * 100::DOUBLE / count(*)::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE AS on_time_pct
  FROM {_delivered} GROUP BY supplier_id
  ORDER BY on_time_pct DESC, supplier_id LIMIT 10
)
SELECT r.supplier_id, s.name, r.on_time_pct, r.on_time_pct >= 85 AS meets_benchmark
FROM r LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
ORDER BY r.on_time_pct DESC, r.supplier_id
