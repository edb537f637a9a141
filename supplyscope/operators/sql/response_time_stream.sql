SELECT supplier_id, count(*)::BIGINT AS n_resolved,
  round_even(avg(response_time_hours::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS response_time_avg_hours
FROM communications
WHERE resolved = 'Yes' AND response_time_hours IS NOT NULL
GROUP BY supplier_id ORDER BY 1
