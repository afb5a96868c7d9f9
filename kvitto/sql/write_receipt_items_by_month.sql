SELECT receipt_id, item_position, purchase_date, CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month,
       final_price
FROM receipt_items
