SELECT *,
  round_even(least(greatest(100::DOUBLE - (
      0.3::DOUBLE * on_time_rate
    + 0.3::DOUBLE * (100::DOUBLE - 5::DOUBLE * avg_defect_rate)
    + 0.2::DOUBLE * greatest(0::DOUBLE, 100::DOUBLE - 0.5::DOUBLE * response_time_avg_hours)
    + 0.2::DOUBLE * po_fulfillment_rate), 0::DOUBLE), 100::DOUBLE) * 100::DOUBLE, 0) / 100::DOUBLE AS risk_score,
  CASE WHEN on_time_rate < 70 OR avg_defect_rate > 10 OR sla_breach_count > 5 THEN 'High'
       WHEN on_time_rate > 90 AND avg_defect_rate < 3 AND sla_breach_count <= 1 THEN 'Low'
       ELSE 'Medium' END AS risk_label
FROM {supplier_features}
