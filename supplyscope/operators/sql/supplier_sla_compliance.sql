WITH o AS (
  SELECT supplier_id, order_date, (actual_delivery - order_date) AS lead FROM {_delivered} WHERE order_date IS NOT NULL
),
m AS (
  SELECT o.supplier_id, o.order_date, o.lead,
    (SELECT min(c.sla_lead_time_days) FROM contracts c
     WHERE c.supplier_id = o.supplier_id AND c.start_date IS NOT NULL AND c.end_date IS NOT NULL
       AND c.sla_lead_time_days IS NOT NULL AND o.order_date BETWEEN c.start_date AND c.end_date) AS sla
  FROM o
)
SELECT supplier_id, count(*)::BIGINT AS n_orders_under_sla,
  count(*) FILTER (WHERE lead <= sla)::BIGINT AS n_within_sla,
  count(*) FILTER (WHERE lead <= sla)::DOUBLE * 100::DOUBLE / count(*)::DOUBLE AS sla_compliance_pct
FROM m WHERE sla IS NOT NULL GROUP BY 1 ORDER BY 1
