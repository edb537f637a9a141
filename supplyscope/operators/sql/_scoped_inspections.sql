SELECT * FROM quality_inspections qi
WHERE qi.receipt_id IN (
  SELECT gr.receipt_id FROM goods_receipts gr WHERE gr.po_id IN (SELECT po_id FROM purchase_orders)
)
