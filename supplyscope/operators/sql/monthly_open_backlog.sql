WITH ends AS (SELECT last_day(m)::DATE AS month_end FROM generate_series(DATE '2023-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(m)),
po AS (SELECT DISTINCT * FROM purchase_orders WHERE status IS DISTINCT FROM 'Cancelled')
SELECT month_end, category, count(*) AS n_open,
  count(*) FILTER (WHERE expected_delivery < month_end) AS n_overdue,
  coalesce(sum(total_value::DECIMAL(28,8))::DOUBLE, 0) AS open_value
FROM ends JOIN po ON order_date <= month_end
  AND (actual_delivery > month_end OR (actual_delivery IS NULL AND status = 'Pending'))
GROUP BY month_end, category
