WITH o AS (
  SELECT DISTINCT po_id, supplier_id, order_date, actual_delivery - order_date AS lead, quantity, unit_price
  FROM purchase_orders WHERE status IN ('Delivered', 'Delayed') AND order_date IS NOT NULL AND actual_delivery IS NOT NULL
),
c AS (
  SELECT DISTINCT contract_id, supplier_id, start_date, end_date, sla_lead_time_days,
    try_cast(regexp_extract(lower(penalty_clause), '([0-9]+([.][0-9]+)?)%.*per (day|week) of delay', 1) AS DOUBLE)
      / CASE WHEN lower(penalty_clause) LIKE '%per week of delay%' THEN 7.0 ELSE 1.0 END AS daily
  FROM contracts
)
SELECT po_id, o.supplier_id, contract_id, (lead - sla_lead_time_days)::INT AS days_over,
  (lead - sla_lead_time_days) * daily AS penalty_pct, (lead - sla_lead_time_days) * daily / 100 * quantity * unit_price AS penalty
FROM o JOIN c ON c.supplier_id = o.supplier_id AND order_date BETWEEN start_date AND end_date AND lead > sla_lead_time_days AND daily > 0
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY (lead - sla_lead_time_days) * daily DESC, contract_id) = 1
