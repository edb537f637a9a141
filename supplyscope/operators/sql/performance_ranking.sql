SELECT supplier_id, name, risk_label,
  round_even((0.3::DOUBLE * on_time_rate + 0.3::DOUBLE * (100::DOUBLE - avg_defect_rate) + 0.4::DOUBLE * (100::DOUBLE - risk_score)) * 10::DOUBLE, 0) / 10::DOUBLE AS perf_score
FROM {_scored} ORDER BY perf_score, supplier_id
