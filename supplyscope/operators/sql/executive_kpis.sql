SELECT
  (SELECT count(*) FILTER (WHERE is_active = 1) FROM suppliers)::BIGINT AS active_suppliers,
  (SELECT coalesce(round_even(count(*) FILTER (WHERE actual_delivery <= expected_delivery)::DOUBLE * 100::DOUBLE / nullif(count(*), 0)::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) FROM {_delivered}) AS on_time_pct,
  (SELECT coalesce(round_even(avg((actual_delivery - order_date)::DOUBLE) * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) FROM {_delivered}) AS avg_lead_time,
  (SELECT coalesce(round_even(avg(defect_rate_pct::DECIMAL(30,8))::DOUBLE * 10::DOUBLE, 0) / 10::DOUBLE, 0.0) FROM quality_inspections) AS avg_defect_rate,
  (SELECT count(*) FILTER (WHERE status = 'Pending') FROM purchase_orders)::BIGINT AS open_orders,
  (SELECT count(*) FILTER (WHERE end_date BETWEEN DATE '2026-04-09' AND DATE '2026-04-09' + INTERVAL 30 DAY) FROM contracts)::BIGINT AS expiring_contracts
