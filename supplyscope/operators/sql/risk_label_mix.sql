SELECT risk_label, count(*)::BIGINT AS n FROM {_scored} GROUP BY risk_label ORDER BY risk_label
