WITH c AS (SELECT count(*) FILTER (WHERE quarter(order_date) = 3) AS peak_n, count(*) AS n FROM purchase_orders)
SELECT peak_n::BIGINT AS peak_n, (n - peak_n)::DOUBLE / 3::DOUBLE AS other_avg,
  peak_n::DOUBLE / greatest((n - peak_n)::DOUBLE / 3::DOUBLE, 1::DOUBLE) AS ratio
FROM c
