WITH b AS (
  SELECT supplier_id, count(*) FILTER (WHERE actual_delivery > expected_delivery)::BIGINT AS breach
  FROM purchase_orders WHERE actual_delivery IS NOT NULL GROUP BY supplier_id
  ORDER BY breach DESC, supplier_id LIMIT 15
)
SELECT b.supplier_id, s.name, b.breach FROM b LEFT JOIN suppliers s ON s.supplier_id = b.supplier_id
ORDER BY b.breach, b.supplier_id DESC
