WITH s AS (SELECT supplier_id, risk_score FROM {supplier_risk_score}),
l AS (SELECT supplier_id, risk_label FROM {supplier_risk_labels}),
d AS (
  SELECT DISTINCT po.supplier_id, material_name, risk_score, risk_label
  FROM purchase_orders po JOIN s ON s.supplier_id = po.supplier_id JOIN l ON l.supplier_id = po.supplier_id
  WHERE status IN ('Delivered', 'Delayed') AND material_name IS NOT NULL
),
a AS (
  SELECT *, row_number() OVER (PARTITION BY material_name ORDER BY risk_score, supplier_id) AS rank,
    count(*) OVER (PARTITION BY material_name) AS n
  FROM d WHERE risk_label <> 'High'
)
SELECT d.supplier_id, d.material_name, coalesce(a.rank, 0) AS rank, a.supplier_id AS alternative_id,
  a.risk_score AS alternative_score, a.risk_label AS alternative_label, coalesce(a.n, 0) AS n_alternatives
FROM d LEFT JOIN a ON a.material_name = d.material_name AND a.rank <= 3
WHERE d.risk_label = 'High'
