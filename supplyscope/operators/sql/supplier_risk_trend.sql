WITH q AS {quarterly_risk_scores},
pairs AS (
  SELECT a.*, b.quarter AS previous_quarter, b.risk_score AS previous_score, b.risk_label AS previous_label
  FROM q a JOIN q b ON b.supplier_id = a.supplier_id
    AND b.quarter = (SELECT max(c.quarter) FROM q c WHERE c.supplier_id = a.supplier_id AND c.quarter < a.quarter)
)
SELECT supplier_id, quarter, previous_quarter, risk_score, previous_score,
  round(risk_score - previous_score, 2) AS score_change, risk_label, previous_label,
  CASE WHEN risk_label = previous_label THEN 'same'
       WHEN risk_label = 'High' OR previous_label = 'Low' THEN 'worse' ELSE 'better' END AS label_change,
  round(risk_score - previous_score, 2) > 0 AS is_rising
FROM pairs
