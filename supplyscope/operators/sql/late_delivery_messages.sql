WITH late AS (
  SELECT DISTINCT po_id, supplier_id, actual_delivery, actual_delivery - expected_delivery AS delay_days
  FROM purchase_orders WHERE actual_delivery > expected_delivery
),
messages AS (SELECT DISTINCT comm_id, supplier_id, comm_date FROM communications)
SELECT m.comm_id, m.supplier_id, m.comm_date, l.po_id, l.actual_delivery, l.delay_days::INT AS delay_days,
  (m.comm_date - l.actual_delivery)::INT AS days_since
FROM messages m LEFT JOIN late l ON l.supplier_id = m.supplier_id AND l.actual_delivery <= m.comm_date
QUALIFY row_number() OVER (PARTITION BY m.comm_id ORDER BY l.actual_delivery DESC NULLS LAST, l.delay_days DESC, l.po_id) = 1
