WITH i AS (
  SELECT po.supplier_id, date_trunc('month', inspection_date)::DATE AS month, avg(defect_rate_pct::DECIMAL(30,8)) AS y
  FROM (SELECT DISTINCT * FROM quality_inspections WHERE inspection_date IS NOT NULL AND defect_rate_pct IS NOT NULL) qi
  JOIN (SELECT DISTINCT receipt_id, po_id FROM goods_receipts) gr ON gr.receipt_id = qi.receipt_id
  JOIN (SELECT DISTINCT po_id, supplier_id FROM purchase_orders) po ON po.po_id = gr.po_id
  WHERE po.supplier_id IS NOT NULL GROUP BY 1, 2
),
x AS (SELECT *, date_diff('month', min(month) OVER (PARTITION BY supplier_id), month)::DOUBLE AS x FROM i),
l AS (
  SELECT supplier_id, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS last, min(y) = max(y) AS flat
  FROM x GROUP BY 1 HAVING count(*) >= 12
),
e AS (
  SELECT l.supplier_id, sqrt(sum((y - a - b * x) * (y - a - b * x)) / (any_value(n) - 2) / regr_sxx(y, x)) AS se
  FROM l JOIN x ON x.supplier_id = l.supplier_id GROUP BY 1
)
SELECT l.supplier_id, n AS n_months, b AS slope_per_month, a AS start_level, a + b * last AS end_level,
  CASE WHEN flat OR abs(b) <= 2 * se THEN 'steady' WHEN b < 0 THEN 'improving' ELSE 'worsening' END AS trend
FROM l JOIN e ON e.supplier_id = l.supplier_id
