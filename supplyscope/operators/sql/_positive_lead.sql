SELECT * FROM purchase_orders
WHERE actual_delivery IS NOT NULL AND order_date IS NOT NULL AND actual_delivery - order_date > 0
