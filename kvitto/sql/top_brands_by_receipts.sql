SELECT brand_code, count(DISTINCT receipt_id) AS receipts_scanned
FROM receipt_items WHERE purchase_date >= DATE '2021-01-20'
GROUP BY brand_code ORDER BY receipts_scanned DESC, brand_code ASC NULLS LAST LIMIT 5
