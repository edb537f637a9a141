WITH d AS (SELECT supplier_id, actual_delivery, expected_delivery, actual_delivery - order_date AS lead FROM {_delivered})
SELECT supplier_id,
  round_even(count(*) FILTER (WHERE actual_delivery <= expected_delivery)::DOUBLE * 100.0::DOUBLE / count(*)::DOUBLE * 100::DOUBLE, 0) / 100::DOUBLE AS on_time_rate,
  avg(lead::DOUBLE) AS avg_lead_time_days,
  coalesce(stddev_samp(lead::DOUBLE), 0.0) AS lead_time_variance,
  count(*) FILTER (WHERE actual_delivery > expected_delivery)::BIGINT AS sla_breach_count
FROM d GROUP BY supplier_id ORDER BY supplier_id
