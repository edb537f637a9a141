-- levenshtein counts bytes, so accented letters are first replaced by signs of one byte.
WITH s AS (
  SELECT DISTINCT supplier_id, name, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS n,
    trim(regexp_replace(lower(category), ' +', ' ', 'g'), ' ') AS c, trim(regexp_replace(lower(country), ' +', ' ', 'g'), ' ') AS l
  FROM suppliers
),
apart AS (SELECT supplier_id, name, n, c, l, string_split(n, '') AS letters FROM s),
pairs AS (
  SELECT a.supplier_id, a.name, b.supplier_id AS match_id, b.name AS match_name,
    CASE WHEN a.n = b.n THEN 0 ELSE levenshtein(translate(a.n, 'áéíóúüöäøåñçêõ', '0123456789@#~^'), translate(b.n, 'áéíóúüöäøåñçêõ', '0123456789@#~^')) END AS edits
  FROM apart a JOIN apart b ON a.c = b.c AND a.l = b.l AND a.supplier_id <> b.supplier_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT supplier_id, name, match_id, match_name, edits::INT AS edits, count(*) OVER (PARTITION BY supplier_id) AS n_similar
FROM pairs WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY edits, match_id) = 1
