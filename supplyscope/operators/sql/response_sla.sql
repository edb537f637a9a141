WITH c AS (SELECT count(*) FILTER (WHERE response_time_hours <= 24) AS ok, count(*) AS n FROM communications WHERE resolved = 'Yes')
SELECT coalesce(round_even(ok::DOUBLE * 100::DOUBLE / nullif(n, 0)::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) AS sla_pct,
  coalesce(round_even(ok::DOUBLE * 100::DOUBLE / nullif(n, 0)::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) - 90::DOUBLE AS delta,
  n::BIGINT AS n_resolved
FROM c
