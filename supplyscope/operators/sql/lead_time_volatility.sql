WITH v AS (
  SELECT supplier_id, count(*) AS n, stddev_samp((actual_delivery - order_date)::DOUBLE) AS sd
  FROM {_positive_lead} GROUP BY supplier_id HAVING count(*) >= 2
)
SELECT v.supplier_id, s.name, round_even(v.sd * 10::DOUBLE, 0) / 10::DOUBLE AS lt_variance, v.sd > 7 AS unpredictable
FROM v LEFT JOIN suppliers s ON s.supplier_id = v.supplier_id
ORDER BY lt_variance DESC, v.supplier_id
