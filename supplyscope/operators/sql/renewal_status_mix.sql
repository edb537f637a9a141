SELECT renewal_status, count(*)::BIGINT AS n FROM contracts WHERE renewal_status IS NOT NULL GROUP BY 1 ORDER BY 1
