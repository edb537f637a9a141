SELECT status, count(*)::BIGINT AS n, count(*)::DOUBLE * 100::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS pct
FROM purchase_orders WHERE status IS NOT NULL GROUP BY status ORDER BY status
