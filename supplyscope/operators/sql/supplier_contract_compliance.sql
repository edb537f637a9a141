SELECT supplier_id, max(CASE WHEN renewal_status = 'Active' THEN 1 ELSE 0 END)::INTEGER AS contract_compliance
FROM contracts GROUP BY supplier_id ORDER BY 1
