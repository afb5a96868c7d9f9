SELECT u.state, i.brand_code, CAST(sum(i.final_price) AS DECIMAL(28,4)) AS total_spend,
       count(DISTINCT i.receipt_id) AS receipts
FROM receipt_items i JOIN bronze_users u ON i.user_id = u.id
WHERE i.brand_code IS NOT NULL GROUP BY 1, 2
