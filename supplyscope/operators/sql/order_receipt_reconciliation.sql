WITH o AS (
  SELECT po_id, min({'s': supplier_id, 'q': quantity, 'p': unit_price}) AS o, bool_or(coalesce(status IN ('Delivered', 'Delayed'), false)) AS closed
  FROM purchase_orders WHERE po_id IS NOT NULL GROUP BY 1
),
r AS (
  SELECT po_id, count(*) AS n, sum(received_quantity::DECIMAL(30,8))::DOUBLE AS q,
    sum(received_quantity::DECIMAL(30,8)) FILTER (WHERE condition = 'Rejected')::DOUBLE AS rejected
  FROM (SELECT DISTINCT * FROM goods_receipts) GROUP BY 1
),
j AS (
  SELECT coalesce(o.po_id, r.po_id) AS po_id, o.o.s AS supplier_id, o.o.q AS ordered_quantity, o.o.p AS price,
    coalesce(n, 0) AS n_receipts, q AS received_quantity, coalesce(rejected, 0) AS rejected_quantity,
    CASE WHEN o.po_id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_receipt' WHEN o.o.q IS NULL OR q IS NULL THEN 'unknown'
         WHEN q < o.o.q THEN 'short' WHEN q > o.o.q THEN 'over' ELSE 'match' END AS outcome
  FROM o FULL JOIN r ON o.po_id = r.po_id WHERE closed OR n IS NOT NULL
)
SELECT po_id, supplier_id, ordered_quantity, n_receipts, received_quantity, rejected_quantity, outcome,
  CASE WHEN outcome IN ('over', 'match') THEN 0
       WHEN outcome IN ('short', 'no_receipt') THEN (ordered_quantity - coalesce(received_quantity, 0)) * price END AS missing_value
FROM j
