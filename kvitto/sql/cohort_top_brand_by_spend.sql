SELECT brand_code, CAST(sum(final_price) AS DECIMAL(28,4)) AS total_spend,
       count(DISTINCT receipt_id) AS num_transactions
FROM receipt_items WHERE brand_code IS NOT NULL AND user_create_date <= DATE '2020-08-20'
GROUP BY brand_code ORDER BY total_spend DESC NULLS FIRST, brand_code ASC LIMIT 1
