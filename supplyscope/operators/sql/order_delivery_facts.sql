SELECT po_id, supplier_id, status,
  (actual_delivery - expected_delivery)::INTEGER AS delay_days,
  (actual_delivery - order_date)::INTEGER AS lead_time,
  (expected_delivery - order_date)::INTEGER AS expected_lead_time,
  actual_delivery <= expected_delivery AS on_time,
  actual_delivery > expected_delivery AS sla_breach,
  month(order_date)::INTEGER AS month, quarter(order_date)::INTEGER AS quarter,
  round_even(quantity * unit_price * 100::DOUBLE, 0) / 100::DOUBLE AS total_value_calc
FROM purchase_orders
