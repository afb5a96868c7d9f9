SELECT i.brand_code, count(DISTINCT i.receipt_id) AS receipts_scanned
FROM receipt_items i JOIN bronze_receipts r ON i.receipt_id = r.id
WHERE DATE '1970-01-01' + CAST(floor(r.dateScanned / 86400000) AS INTEGER) >= DATE '2021-01-20'
GROUP BY i.brand_code ORDER BY receipts_scanned DESC, i.brand_code ASC NULLS LAST LIMIT 5
