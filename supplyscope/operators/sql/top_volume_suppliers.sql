SELECT supplier_id, count(*)::BIGINT AS n FROM {_completed} GROUP BY supplier_id ORDER BY n DESC, supplier_id LIMIT 5
