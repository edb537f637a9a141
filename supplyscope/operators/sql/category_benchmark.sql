SELECT category, avg(on_time_rate::DECIMAL(30,8))::DOUBLE AS delivery,
  greatest(0::DOUBLE, 100::DOUBLE - 5::DOUBLE * avg(avg_defect_rate::DECIMAL(30,8))::DOUBLE) AS quality,
  60.0::DOUBLE AS responsiveness, 65.0::DOUBLE AS cost_compliance, 90.0::DOUBLE AS fulfillment
FROM {supplier_features} WHERE category IS NOT NULL GROUP BY category ORDER BY category
