SELECT s.supplier_id, s.name, s.category,
  coalesce(d.on_time_rate, 50.0)::DOUBLE AS on_time_rate,
  coalesce(d.avg_lead_time_days, 15.0)::DOUBLE AS avg_lead_time_days,
  coalesce(d.lead_time_variance, 5.0)::DOUBLE AS lead_time_variance,
  coalesce(d.sla_breach_count, 0)::BIGINT AS sla_breach_count,
  coalesce(q.avg_defect_rate, 5.0)::DOUBLE AS avg_defect_rate,
  coalesce(r.response_time_avg_hours, 24.0)::DOUBLE AS response_time_avg_hours,
  coalesce(f.po_fulfillment_rate, 90.0)::DOUBLE AS po_fulfillment_rate,
  coalesce(c.contract_compliance, 0)::INTEGER AS contract_compliance
FROM suppliers s
LEFT JOIN {supplier_delivery_stats} d ON d.supplier_id = s.supplier_id
LEFT JOIN {supplier_defect_rate} q ON q.supplier_id = s.supplier_id
LEFT JOIN {supplier_response_time} r ON r.supplier_id = s.supplier_id
LEFT JOIN {supplier_fulfillment} f ON f.supplier_id = s.supplier_id
LEFT JOIN {supplier_contract_compliance} c ON c.supplier_id = s.supplier_id
WHERE s.is_active = 1
ORDER BY s.supplier_id
