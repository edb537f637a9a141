SELECT 'suppliers' AS "table", (SELECT count(*) FROM suppliers)::BIGINT AS n_rows
UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders)::BIGINT
UNION ALL SELECT 'goods_receipts', (SELECT count(*) FROM goods_receipts)::BIGINT
UNION ALL SELECT 'quality_inspections', (SELECT count(*) FROM quality_inspections)::BIGINT
UNION ALL SELECT 'communications', (SELECT count(*) FROM communications)::BIGINT
UNION ALL SELECT 'contracts', (SELECT count(*) FROM contracts)::BIGINT
