WITH c AS (SELECT * FROM {_completed}),
cats AS (SELECT list(DISTINCT category ORDER BY category) AS levels FROM c WHERE category IS NOT NULL),
codes AS (SELECT supplier_id, (dense_rank() OVER (ORDER BY supplier_id) - 1)::INTEGER AS code FROM (SELECT DISTINCT supplier_id FROM c)),
hist AS (
  SELECT supplier_id, avg((actual_delivery - order_date)::DOUBLE) AS historical_avg_lead_time,
    count(*) FILTER (WHERE status = 'Delayed')::DOUBLE * 100::DOUBLE / count(*)::DOUBLE AS historical_delay_rate
  FROM c GROUP BY 1
)
SELECT c.po_id, codes.code AS supplier_code, c.quantity, c.unit_price, month(c.order_date)::INTEGER AS month,
  quarter(c.order_date)::INTEGER AS quarter, (c.expected_delivery - c.order_date)::INTEGER AS expected_lead_time_days,
  hist.historical_avg_lead_time, hist.historical_delay_rate,
  list_transform(cats.levels, lambda x: coalesce((c.category = x)::INTEGER, 0)) AS category_flags,
  (c.actual_delivery - c.order_date)::INTEGER AS label
FROM c CROSS JOIN cats
LEFT JOIN codes ON codes.supplier_id = c.supplier_id
LEFT JOIN hist ON hist.supplier_id = c.supplier_id
