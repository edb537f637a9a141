WITH g AS (
  SELECT inspection_id, defect_rate_pct, inspection_result AS stored_result,
    CASE WHEN defect_rate_pct IS NULL THEN NULL WHEN defect_rate_pct > 10 THEN 'Fail'
         WHEN defect_rate_pct > 5 THEN 'Conditional' ELSE 'Pass' END AS grade
  FROM quality_inspections
)
SELECT *, CASE WHEN grade IS NULL THEN NULL ELSE stored_result IS NOT DISTINCT FROM grade END AS agrees FROM g
