SELECT category, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS n_orders,
  avg(cost_variance_pct::DECIMAL(30,8))::DOUBLE AS cost_variance_pct
FROM {_price_variance} WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
