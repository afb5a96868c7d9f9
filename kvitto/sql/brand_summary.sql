SELECT brand_code, count(DISTINCT receipt_id) AS receipts, count(DISTINCT user_id) AS buyers, count(*) AS item_lines,
       CAST(sum(final_price) AS DECIMAL(28,4)) AS total_spend, CAST(sum(qty_purchased) AS BIGINT) AS total_quantity
FROM receipt_items GROUP BY brand_code
