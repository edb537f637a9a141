SELECT channel, count(*)::BIGINT AS n, count(*)::DOUBLE * 100::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS pct
FROM communications WHERE channel IS NOT NULL GROUP BY channel ORDER BY 1
