SELECT * FROM purchase_orders
