WITH l AS (
  SELECT category, (actual_delivery - order_date)::DOUBLE AS lead FROM {_positive_lead}
  WHERE category IN ('Raw Materials', 'Packaging', 'Electronics', 'Logistics', 'MRO')
),
q AS (
  SELECT category, count(*) AS n, quantile_cont(lead, 0.25) AS q1, quantile_cont(lead, 0.5) AS median,
    quantile_cont(lead, 0.75) AS q3
  FROM l GROUP BY category
)
SELECT q.category, q.n::BIGINT AS n, q.q1, q.median, q.q3,
  min(CASE WHEN l.lead >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.lead END) AS lower_whisker,
  max(CASE WHEN l.lead <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.lead END) AS upper_whisker,
  count(*) FILTER (WHERE l.lead < q.q1 - 1.5 * (q.q3 - q.q1) OR l.lead > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_outliers
FROM q JOIN l ON l.category = q.category
GROUP BY q.category, q.n, q.q1, q.median, q.q3
ORDER BY 1
