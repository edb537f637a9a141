SELECT supplier_id, risk_score FROM {_scored} ORDER BY supplier_id
