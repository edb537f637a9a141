SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS po_count,
  coalesce(sum(total_value::DECIMAL(30,8))::DOUBLE, 0::DOUBLE) AS total_value
FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
