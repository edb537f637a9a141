WITH named AS (
  SELECT d.*, s.name FROM {defect_vs_delay} d JOIN suppliers s ON s.supplier_id = d.supplier_id WHERE s.name IS NOT NULL AND defect_rate_pct IS NOT NULL
),
kept AS (
  SELECT name FROM named GROUP BY name ORDER BY avg(defect_rate_pct::DECIMAL(30,8)) DESC NULLS LAST, name LIMIT 15
),
rows AS (
  SELECT n.name, strftime(n.inspection_date, '%Y-%m') AS month, n.defect_rate_pct
  FROM named n WHERE n.name IN (SELECT name FROM kept) AND n.inspection_date IS NOT NULL
),
cells AS (SELECT name, month, avg(defect_rate_pct::DECIMAL(30,8))::DOUBLE AS v FROM rows GROUP BY name, month)
SELECT k.name, m.month, coalesce(c.v, 0::DOUBLE) AS avg_defect_rate
FROM kept k CROSS JOIN (SELECT DISTINCT month FROM rows) m
LEFT JOIN cells c ON c.name = k.name AND c.month = m.month
ORDER BY 1, 2
