SELECT supplier_id, count(*)::BIGINT AS n_orders, avg(cost_variance_pct::DECIMAL(30,8))::DOUBLE AS cost_variance_pct,
  max(cost_variance_pct) AS max_cost_variance_pct
FROM {_price_variance} GROUP BY 1 ORDER BY 1
