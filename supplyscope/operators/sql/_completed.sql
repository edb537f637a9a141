SELECT * FROM purchase_orders
WHERE status IN ('Delivered', 'Delayed') AND actual_delivery IS NOT NULL AND order_date IS NOT NULL
  AND actual_delivery - order_date > 0
