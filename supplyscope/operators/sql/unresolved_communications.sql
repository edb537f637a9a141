SELECT supplier_id, count(*)::BIGINT AS n_unresolved,
  count(*) FILTER (WHERE (DATE '2026-04-09' - comm_date) * 24 > 48)::BIGINT AS n_unresolved_over_limit,
  min(comm_date) AS oldest_comm_date
FROM communications WHERE resolved IS DISTINCT FROM 'Yes' GROUP BY 1 ORDER BY 1
