WITH o AS (
  SELECT year(order_date)::INT AS year, o.category, country, o.supplier_id, total_value::DECIMAL(28, 8) AS v
  FROM (SELECT DISTINCT * FROM purchase_orders WHERE status IS DISTINCT FROM 'Cancelled') o
  LEFT JOIN (SELECT DISTINCT supplier_id, country FROM suppliers) USING (supplier_id)
),
per_supplier AS (
  SELECT grouping(year, category, country) AS g, year, category, country, supplier_id, count(*) AS n, coalesce(sum(v), 0) AS spend
  FROM o GROUP BY GROUPING SETS (
    (supplier_id), (year, supplier_id), (category, supplier_id), (country, supplier_id),
    (year, category, supplier_id), (year, country, supplier_id), (category, country, supplier_id), (year, category, country, supplier_id))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g, year, category, country ORDER BY spend DESC, supplier_id) AS r FROM per_supplier)
SELECT ['year,category,country', 'year,category', 'year,country', 'year', 'category,country', 'category', 'country', 'total'][g + 1] AS dimensions,
  year, category, country, sum(n)::BIGINT AS n_orders, sum(spend)::DOUBLE AS spend, count(*)::BIGINT AS n_suppliers,
  max(supplier_id) FILTER (WHERE r = 1) AS top_supplier_id,
  CASE WHEN sum(spend) > 0 THEN 100 * (max(spend) FILTER (WHERE r = 1))::DOUBLE / sum(spend)::DOUBLE END AS top_share_pct
FROM ranked GROUP BY g, year, category, country
