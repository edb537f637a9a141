SELECT inspection_result, count(*)::BIGINT AS n, count(*)::DOUBLE * 100::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS pct
FROM {_scoped_inspections} WHERE inspection_result IS NOT NULL GROUP BY inspection_result ORDER BY 1
