, codes AS (
  SELECT DISTINCT receipt_id, brand_code FROM receipt_items WHERE brand_code IS NOT NULL
), counts AS (
  SELECT brand_code, count(*) AS n FROM codes GROUP BY 1
)
SELECT a.brand_code AS brand_a, b.brand_code AS brand_b, count(*) AS receipts_both,
  any_value(x.n) AS receipts_a, any_value(y.n) AS receipts_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM codes) / (any_value(x.n) * any_value(y.n)) AS lift
FROM codes a JOIN codes b ON a.receipt_id = b.receipt_id AND a.brand_code < b.brand_code
  JOIN counts x ON x.brand_code = a.brand_code JOIN counts y ON y.brand_code = b.brand_code
GROUP BY 1, 2
