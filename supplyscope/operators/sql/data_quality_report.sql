SELECT 'suppliers' AS "table", 'not_null' AS rule, 'supplier_id' AS "column", count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS n_violations FROM suppliers
UNION ALL SELECT 'suppliers' AS "table", 'not_null' AS rule, 'name' AS "column", count(*) FILTER (WHERE name IS NULL)::BIGINT AS n_violations FROM suppliers
UNION ALL SELECT 'suppliers' AS "table", 'not_null' AS rule, 'category' AS "column", count(*) FILTER (WHERE category IS NULL)::BIGINT AS n_violations FROM suppliers
UNION ALL SELECT 'suppliers' AS "table", 'not_null' AS rule, 'country' AS "column", count(*) FILTER (WHERE country IS NULL)::BIGINT AS n_violations FROM suppliers
UNION ALL SELECT 'suppliers', 'primary_key', 'supplier_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'po_id' AS "column", count(*) FILTER (WHERE po_id IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'supplier_id' AS "column", count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'material_name' AS "column", count(*) FILTER (WHERE material_name IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'quantity' AS "column", count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'unit_price' AS "column", count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'order_date' AS "column", count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'expected_delivery' AS "column", count(*) FILTER (WHERE expected_delivery IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS "table", 'not_null' AS rule, 'status' AS "column", count(*) FILTER (WHERE status IS NULL)::BIGINT AS n_violations FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'domain', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Delivered', 'Delayed', 'Cancelled'))::BIGINT FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'primary_key', 'po_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM purchase_orders WHERE po_id IS NOT NULL GROUP BY po_id HAVING count(*) > 1)
UNION ALL SELECT 'goods_receipts' AS "table", 'not_null' AS rule, 'receipt_id' AS "column", count(*) FILTER (WHERE receipt_id IS NULL)::BIGINT AS n_violations FROM goods_receipts
UNION ALL SELECT 'goods_receipts' AS "table", 'not_null' AS rule, 'po_id' AS "column", count(*) FILTER (WHERE po_id IS NULL)::BIGINT AS n_violations FROM goods_receipts
UNION ALL SELECT 'goods_receipts' AS "table", 'not_null' AS rule, 'received_date' AS "column", count(*) FILTER (WHERE received_date IS NULL)::BIGINT AS n_violations FROM goods_receipts
UNION ALL SELECT 'goods_receipts' AS "table", 'not_null' AS rule, 'received_quantity' AS "column", count(*) FILTER (WHERE received_quantity IS NULL)::BIGINT AS n_violations FROM goods_receipts
UNION ALL SELECT 'goods_receipts' AS "table", 'not_null' AS rule, 'condition' AS "column", count(*) FILTER (WHERE condition IS NULL)::BIGINT AS n_violations FROM goods_receipts
UNION ALL SELECT 'goods_receipts', 'domain', 'condition', count(*) FILTER (WHERE condition IS NOT NULL AND condition NOT IN ('Accepted', 'Rejected', 'Partial'))::BIGINT FROM goods_receipts
UNION ALL SELECT 'goods_receipts', 'primary_key', 'receipt_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM goods_receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING count(*) > 1)
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'inspection_id' AS "column", count(*) FILTER (WHERE inspection_id IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'receipt_id' AS "column", count(*) FILTER (WHERE receipt_id IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'inspection_date' AS "column", count(*) FILTER (WHERE inspection_date IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'inspector_name' AS "column", count(*) FILTER (WHERE inspector_name IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'defect_rate_pct' AS "column", count(*) FILTER (WHERE defect_rate_pct IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections' AS "table", 'not_null' AS rule, 'inspection_result' AS "column", count(*) FILTER (WHERE inspection_result IS NULL)::BIGINT AS n_violations FROM quality_inspections
UNION ALL SELECT 'quality_inspections', 'domain', 'inspection_result', count(*) FILTER (WHERE inspection_result IS NOT NULL AND inspection_result NOT IN ('Pass', 'Fail', 'Conditional'))::BIGINT FROM quality_inspections
UNION ALL SELECT 'quality_inspections', 'domain', 'defect_rate_pct', count(*) FILTER (WHERE defect_rate_pct IS NOT NULL AND NOT (defect_rate_pct BETWEEN 0.0 AND 100.0))::BIGINT FROM quality_inspections
UNION ALL SELECT 'quality_inspections', 'primary_key', 'inspection_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM quality_inspections WHERE inspection_id IS NOT NULL GROUP BY inspection_id HAVING count(*) > 1)
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'comm_id' AS "column", count(*) FILTER (WHERE comm_id IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'supplier_id' AS "column", count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'comm_date' AS "column", count(*) FILTER (WHERE comm_date IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'channel' AS "column", count(*) FILTER (WHERE channel IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'subject' AS "column", count(*) FILTER (WHERE subject IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications' AS "table", 'not_null' AS rule, 'resolved' AS "column", count(*) FILTER (WHERE resolved IS NULL)::BIGINT AS n_violations FROM communications
UNION ALL SELECT 'communications', 'domain', 'channel', count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('Email', 'Call', 'Meeting', 'Portal'))::BIGINT FROM communications
UNION ALL SELECT 'communications', 'domain', 'priority', count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('Low', 'Normal', 'High', 'Critical'))::BIGINT FROM communications
UNION ALL SELECT 'communications', 'domain', 'resolved', count(*) FILTER (WHERE resolved IS NOT NULL AND resolved NOT IN ('Yes', 'No'))::BIGINT FROM communications
UNION ALL SELECT 'communications', 'primary_key', 'comm_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM communications WHERE comm_id IS NOT NULL GROUP BY comm_id HAVING count(*) > 1)
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'contract_id' AS "column", count(*) FILTER (WHERE contract_id IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'supplier_id' AS "column", count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'start_date' AS "column", count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'end_date' AS "column", count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'value_inr' AS "column", count(*) FILTER (WHERE value_inr IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'sla_lead_time_days' AS "column", count(*) FILTER (WHERE sla_lead_time_days IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts' AS "table", 'not_null' AS rule, 'renewal_status' AS "column", count(*) FILTER (WHERE renewal_status IS NULL)::BIGINT AS n_violations FROM contracts
UNION ALL SELECT 'contracts', 'domain', 'renewal_status', count(*) FILTER (WHERE renewal_status IS NOT NULL AND renewal_status NOT IN ('Active', 'Expired', 'Renewed', 'Under Review'))::BIGINT FROM contracts
UNION ALL SELECT 'contracts', 'primary_key', 'contract_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1)
UNION ALL SELECT 'purchase_orders', 'foreign_key', 'supplier_id', count(*)::BIGINT FROM purchase_orders WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL SELECT 'goods_receipts', 'foreign_key', 'po_id', count(*)::BIGINT FROM goods_receipts WHERE po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM purchase_orders WHERE po_id IS NOT NULL)
UNION ALL SELECT 'quality_inspections', 'foreign_key', 'receipt_id', count(*)::BIGINT FROM quality_inspections WHERE receipt_id IS NOT NULL AND receipt_id NOT IN (SELECT receipt_id FROM goods_receipts WHERE receipt_id IS NOT NULL)
UNION ALL SELECT 'communications', 'foreign_key', 'supplier_id', count(*)::BIGINT FROM communications WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL SELECT 'contracts', 'foreign_key', 'supplier_id', count(*)::BIGINT FROM contracts WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
