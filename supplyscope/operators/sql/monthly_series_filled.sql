WITH obs AS (
  SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, avg((actual_delivery - order_date)::DOUBLE) AS lead_time
  FROM {_completed} GROUP BY 1, 2
),
spans AS (SELECT supplier_id, min(month) AS lo, max(month) AS hi FROM obs GROUP BY 1 HAVING count(*) >= 12),
grid AS (
  SELECT supplier_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM spans
),
g AS (
  SELECT grid.supplier_id, grid.month, obs.lead_time,
    (year(grid.month) * 12 + month(grid.month)) AS idx
  FROM grid LEFT JOIN obs ON obs.supplier_id = grid.supplier_id AND obs.month = grid.month
),
w AS (
  SELECT *,
    last_value(lead_time IGNORE NULLS) OVER (PARTITION BY supplier_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN lead_time IS NOT NULL THEN idx END IGNORE NULLS) OVER (PARTITION BY supplier_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pi,
    first_value(lead_time IGNORE NULLS) OVER (PARTITION BY supplier_id ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN lead_time IS NOT NULL THEN idx END IGNORE NULLS) OVER (PARTITION BY supplier_id ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ni
  FROM g
)
SELECT supplier_id, month,
  coalesce(lead_time, pv + (nv - pv) * (idx - pi)::DOUBLE / (ni - pi)::DOUBLE) AS lead_time,
  lead_time IS NULL AS is_filled
FROM w ORDER BY 1, 2
