WITH gr AS (SELECT DISTINCT * FROM goods_receipts), qi AS (SELECT DISTINCT * FROM quality_inspections),
r AS (
  SELECT warehouse_location, count(*) AS n_receipts,
    count(*) FILTER (WHERE condition = 'Accepted') AS n_accepted,
    count(*) FILTER (WHERE condition = 'Partial') AS n_partial,
    count(*) FILTER (WHERE condition = 'Rejected') AS n_rejected,
    count(*) FILTER (WHERE condition IS NULL OR condition NOT IN ('Accepted', 'Partial', 'Rejected')) AS n_other
  FROM gr GROUP BY 1
),
i AS (
  SELECT warehouse_location, count(*) AS n_inspections, avg(defect_rate_pct::DECIMAL(28,8)) AS avg_defect_rate
  FROM qi JOIN (SELECT DISTINCT warehouse_location, receipt_id FROM gr) g ON g.receipt_id = qi.receipt_id GROUP BY 1
)
SELECT r.*, coalesce(n_inspections, 0) AS n_inspections, avg_defect_rate
FROM r LEFT JOIN i ON i.warehouse_location IS NOT DISTINCT FROM r.warehouse_location
