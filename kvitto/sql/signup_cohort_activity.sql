SELECT CAST(date_trunc('month', user_create_date) AS DATE) AS signup_month,
       CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month,
       count(DISTINCT user_id) AS active_users, count(DISTINCT receipt_id) AS receipts
FROM receipt_items WHERE user_create_date IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
