WITH done AS (SELECT DISTINCT po_id FROM purchase_orders WHERE status IN ('Delivered', 'Delayed')),
rc AS (SELECT DISTINCT gr.po_id, gr.receipt_id FROM goods_receipts gr WHERE gr.po_id IN (SELECT po_id FROM done)),
rids AS (SELECT DISTINCT receipt_id FROM rc WHERE receipt_id IS NOT NULL)
SELECT 'order_without_receipt' AS rule, (SELECT count(*) FROM done WHERE po_id NOT IN (SELECT po_id FROM goods_receipts WHERE po_id IS NOT NULL))::BIGINT AS n_violations
UNION ALL SELECT 'order_with_many_receipts', (SELECT count(*) FROM (SELECT po_id FROM rc GROUP BY po_id HAVING count(DISTINCT receipt_id) >= 2))::BIGINT
UNION ALL SELECT 'receipt_without_inspection', (SELECT count(*) FROM rids WHERE receipt_id NOT IN (SELECT receipt_id FROM quality_inspections WHERE receipt_id IS NOT NULL))::BIGINT
UNION ALL SELECT 'receipt_with_many_inspections', (SELECT count(*) FROM (SELECT receipt_id FROM quality_inspections WHERE receipt_id IN (SELECT receipt_id FROM rids) GROUP BY receipt_id HAVING count(DISTINCT inspection_id) >= 2))::BIGINT
UNION ALL SELECT 'non_positive_lead_time', (SELECT count(DISTINCT po_id) FROM purchase_orders WHERE po_id IN (SELECT po_id FROM done) AND actual_delivery - order_date <= 0)::BIGINT
