WITH c AS (SELECT DISTINCT * FROM contracts WHERE supplier_id IS NOT NULL),
e AS (
  SELECT supplier_id, count(*) AS n_ending, min(end_date) AS first_end FROM c
  WHERE end_date BETWEEN DATE '2026-04-09' AND DATE '2026-05-09' GROUP BY 1
),
s AS (
  SELECT supplier_id, sum(total_value::DECIMAL(30,8))::DOUBLE AS spend FROM (SELECT DISTINCT * FROM purchase_orders)
  WHERE order_date > DATE '2025-04-09' AND order_date <= DATE '2026-04-09' AND status IS DISTINCT FROM 'Cancelled' GROUP BY 1
)
SELECT e.supplier_id, (SELECT min(name) FROM suppliers n WHERE n.supplier_id = e.supplier_id) AS name, n_ending, first_end,
  EXISTS (SELECT 1 FROM c WHERE c.supplier_id = e.supplier_id AND start_date <= DATE '2026-05-09' AND end_date > DATE '2026-05-09') AS is_covered,
  coalesce(spend, 0) AS annual_spend, coalesce(spend, 0) * 0.18 AS extra_cost_low, coalesce(spend, 0) * 0.22 AS extra_cost_high
FROM e LEFT JOIN s ON s.supplier_id = e.supplier_id
