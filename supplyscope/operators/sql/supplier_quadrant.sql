WITH t AS (
  SELECT s.*, coalesce(v.spend, 100000::DOUBLE) AS total_value
  FROM {_scored} s
  LEFT JOIN (SELECT supplier_id, coalesce(sum(total_value::DECIMAL(30,8))::DOUBLE, 0::DOUBLE) AS spend
             FROM purchase_orders GROUP BY supplier_id) v ON v.supplier_id = s.supplier_id
)
SELECT supplier_id, on_time_rate, avg_defect_rate, risk_label, total_value,
  CASE WHEN total_value >= 0 THEN sqrt(total_value) / 80::DOUBLE END AS bubble_size,
  CASE WHEN on_time_rate >= 85 AND avg_defect_rate <= 5 THEN 'Champions'
       WHEN on_time_rate >= 85 THEN 'Quality Risk'
       WHEN avg_defect_rate <= 5 THEN 'Delivery Risk'
       ELSE 'Critical' END AS quadrant
FROM t ORDER BY supplier_id
