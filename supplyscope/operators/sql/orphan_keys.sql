SELECT 'purchase_orders.supplier_id' AS relation, supplier_id AS missing_key, count(*)::BIGINT AS n_rows FROM purchase_orders
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'goods_receipts.po_id', po_id, count(*)::BIGINT FROM goods_receipts
  WHERE po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM purchase_orders WHERE po_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'quality_inspections.receipt_id', receipt_id, count(*)::BIGINT FROM quality_inspections
  WHERE receipt_id IS NOT NULL AND receipt_id NOT IN (SELECT receipt_id FROM goods_receipts WHERE receipt_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'communications.supplier_id', supplier_id, count(*)::BIGINT FROM communications
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'contracts.supplier_id', supplier_id, count(*)::BIGINT FROM contracts
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY 2
