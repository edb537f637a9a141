SELECT sc.supplier_id, sc.risk_score, sc.risk_label, r.delivery, r.quality, r.responsiveness, r.cost_compliance, r.fulfillment,
  coalesce(o.n_orders, 0)::BIGINT AS n_orders, coalesce(o.spend, 0::DOUBLE) AS total_spend,
  coalesce(c.n_comm, 0)::BIGINT AS n_communications, coalesce(c.n_open, 0)::BIGINT AS open_communications,
  coalesce(k.n_ct, 0)::BIGINT AS n_contracts, k.next_end AS next_contract_end
FROM {supplier_scorecard} sc
LEFT JOIN {supplier_radar} r ON r.supplier_id = sc.supplier_id
LEFT JOIN (SELECT supplier_id, count(*) AS n_orders, coalesce(sum(total_value::DECIMAL(30,8))::DOUBLE, 0::DOUBLE) AS spend
           FROM purchase_orders GROUP BY supplier_id) o ON o.supplier_id = sc.supplier_id
LEFT JOIN (SELECT supplier_id, count(*) AS n_comm, count(*) FILTER (WHERE resolved IS DISTINCT FROM 'Yes') AS n_open
           FROM communications GROUP BY supplier_id) c ON c.supplier_id = sc.supplier_id
LEFT JOIN (SELECT supplier_id, count(*) AS n_ct, min(CASE WHEN end_date >= DATE '2026-04-09' THEN end_date END) AS next_end
           FROM contracts GROUP BY supplier_id) k ON k.supplier_id = sc.supplier_id
ORDER BY sc.supplier_id
