SELECT count(risk_score)::BIGINT AS count, avg(risk_score::DECIMAL(30,8))::DOUBLE AS mean, stddev_samp(risk_score) AS std,
  min(risk_score) AS min, quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median,
  quantile_cont(risk_score, 0.75) AS q3, max(risk_score) AS max
FROM {_scored}
