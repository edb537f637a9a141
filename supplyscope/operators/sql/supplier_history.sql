SELECT supplier_id, avg((actual_delivery - order_date)::DOUBLE) AS historical_avg_lead_time, count(*)::BIGINT AS total_pos,
  count(*) FILTER (WHERE status = 'Delayed')::BIGINT AS delayed_count,
  count(*) FILTER (WHERE status = 'Delayed')::DOUBLE * 100::DOUBLE / count(*)::DOUBLE AS historical_delay_rate
FROM {_completed} GROUP BY supplier_id ORDER BY 1
