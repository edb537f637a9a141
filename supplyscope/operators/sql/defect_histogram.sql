WITH v AS (
  SELECT CASE WHEN defect_rate_pct = 100 AND 2 * floor(defect_rate_pct / 2) = 100 THEN 98::DOUBLE
              ELSE (2 * floor(defect_rate_pct / 2))::DOUBLE END AS bin_start
  FROM {_scoped_inspections} WHERE defect_rate_pct BETWEEN 0 AND 100
)
SELECT bin_start, bin_start + 2::DOUBLE AS bin_end, count(*)::BIGINT AS n FROM v GROUP BY bin_start ORDER BY bin_start
