SELECT 'suppliers' AS "table", supplier_id AS key, count(*)::BIGINT AS n_rows, count(DISTINCT s) = 1 AS identical
FROM (SELECT supplier_id, suppliers AS s FROM suppliers) GROUP BY supplier_id HAVING count(*) > 1 OR supplier_id IS NULL
UNION ALL SELECT 'purchase_orders', po_id, count(*)::BIGINT, count(DISTINCT s) = 1
FROM (SELECT po_id, purchase_orders AS s FROM purchase_orders) GROUP BY po_id HAVING count(*) > 1 OR po_id IS NULL
UNION ALL SELECT 'goods_receipts', receipt_id, count(*)::BIGINT, count(DISTINCT s) = 1
FROM (SELECT receipt_id, goods_receipts AS s FROM goods_receipts) GROUP BY receipt_id HAVING count(*) > 1 OR receipt_id IS NULL
UNION ALL SELECT 'quality_inspections', inspection_id, count(*)::BIGINT, count(DISTINCT s) = 1
FROM (SELECT inspection_id, quality_inspections AS s FROM quality_inspections) GROUP BY inspection_id HAVING count(*) > 1 OR inspection_id IS NULL
UNION ALL SELECT 'communications', comm_id, count(*)::BIGINT, count(DISTINCT s) = 1
FROM (SELECT comm_id, communications AS s FROM communications) GROUP BY comm_id HAVING count(*) > 1 OR comm_id IS NULL
UNION ALL SELECT 'contracts', contract_id, count(*)::BIGINT, count(DISTINCT s) = 1
FROM (SELECT contract_id, contracts AS s FROM contracts) GROUP BY contract_id HAVING count(*) > 1 OR contract_id IS NULL
