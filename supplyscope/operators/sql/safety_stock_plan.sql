WITH o AS (
  SELECT DISTINCT * FROM purchase_orders
  WHERE order_date > DATE '2026-04-09' - 365 AND order_date <= DATE '2026-04-09' AND status IS DISTINCT FROM 'Cancelled'
),
items AS (SELECT DISTINCT material_name, unit FROM o),
days AS (SELECT (DATE '2026-04-09' - i::INT) AS day FROM range(365) t(i)),
ordered AS (SELECT material_name, unit, order_date, sum(quantity) AS q FROM o GROUP BY ALL),
demand AS (
  SELECT items.material_name, items.unit, avg(coalesce(q, 0)) AS daily_demand, stddev_samp(coalesce(q, 0)) AS demand_sd
  FROM items CROSS JOIN days
  LEFT JOIN ordered r ON r.material_name IS NOT DISTINCT FROM items.material_name AND r.unit IS NOT DISTINCT FROM items.unit AND r.order_date = day
  GROUP BY ALL
),
leads AS (
  SELECT material_name, unit, avg(actual_delivery - order_date) AS lead_time, stddev_samp(actual_delivery - order_date) AS lead_time_sd
  FROM o WHERE actual_delivery > order_date GROUP BY ALL HAVING count(*) >= 2
),
plan AS (
  SELECT d.*, lead_time, lead_time_sd, 1.645 * sqrt(lead_time * demand_sd ^ 2 + daily_demand ^ 2 * lead_time_sd ^ 2) AS safety_stock
  FROM demand d JOIN leads l ON d.material_name IS NOT DISTINCT FROM l.material_name AND d.unit IS NOT DISTINCT FROM l.unit
)
SELECT *, daily_demand * lead_time + safety_stock AS reorder_point FROM plan
