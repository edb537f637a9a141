SELECT supplier_id, on_time_rate, avg_defect_rate, sla_breach_count, risk_label FROM {_scored} ORDER BY supplier_id
