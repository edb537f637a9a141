SELECT category, count(*)::BIGINT AS n_suppliers,
  count(*) FILTER (WHERE risk_label = 'High')::BIGINT AS n_high, count(*) FILTER (WHERE risk_label = 'Medium')::BIGINT AS n_medium,
  count(*) FILTER (WHERE risk_label = 'Low')::BIGINT AS n_low,
  avg(risk_score::DECIMAL(30,8))::DOUBLE AS mean_risk_score, max(risk_score) AS max_risk_score
FROM {_scored} GROUP BY category ORDER BY category
