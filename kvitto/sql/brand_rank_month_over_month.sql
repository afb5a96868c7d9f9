SELECT coalesce(p.brand_code, c.brand_code) AS brand_code, p.rnk AS previous_rank, c.rnk AS current_rank
FROM (SELECT * FROM (SELECT brand_code, rank() OVER (ORDER BY count(DISTINCT receipt_id) DESC) AS rnk
                     FROM receipt_items WHERE date_trunc('month', purchase_date) = DATE '2021-01-01'
                     GROUP BY brand_code) WHERE rnk <= 5) p
FULL JOIN (SELECT * FROM (SELECT brand_code, rank() OVER (ORDER BY count(DISTINCT receipt_id) DESC) AS rnk
                     FROM receipt_items WHERE date_trunc('month', purchase_date) = DATE '2021-02-01'
                     GROUP BY brand_code) WHERE rnk <= 5) c
ON p.brand_code = c.brand_code
