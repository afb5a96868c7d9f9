SELECT month, brand_code, receipt_count, rank() OVER (PARTITION BY month ORDER BY receipt_count DESC) AS brand_rank
FROM (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, brand_code,
             count(DISTINCT receipt_id) AS receipt_count
      FROM receipt_items WHERE purchase_date IS NOT NULL GROUP BY 1, 2)
