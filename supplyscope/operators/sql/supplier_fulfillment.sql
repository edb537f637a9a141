WITH p AS (
  SELECT po.supplier_id,
    CASE WHEN gr.received_quantity IS NULL OR po.quantity IS NULL OR po.quantity = 0 THEN NULL
         ELSE least(greatest(gr.received_quantity * 100::DOUBLE / po.quantity, 0::DOUBLE), 100::DOUBLE) END AS f
  FROM goods_receipts gr JOIN purchase_orders po ON po.po_id = gr.po_id
)
SELECT supplier_id, round_even(avg(f::DECIMAL(30,8)) * 100::DOUBLE, 0) / 100::DOUBLE AS po_fulfillment_rate
FROM p GROUP BY supplier_id ORDER BY 1
