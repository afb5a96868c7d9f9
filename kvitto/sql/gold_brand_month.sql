SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, brand_code,
       count(DISTINCT receipt_id) AS receipts, count(*) AS item_lines,
       CAST(sum(final_price) AS DECIMAL(28,4)) AS total_spend, CAST(sum(qty_purchased) AS BIGINT) AS total_quantity
FROM receipt_items GROUP BY 1, 2
