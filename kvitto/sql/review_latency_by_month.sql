SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(dateScanned / 86400000) AS INTEGER)) AS DATE) AS scan_month,
       count(*) AS receipts, avg((finishedDate - dateScanned) / 3600000.0) AS avg_hours,
       max((finishedDate - dateScanned) / 3600000.0) AS max_hours
FROM bronze_receipts
WHERE rewardsReceiptStatus = 'FINISHED' AND dateScanned IS NOT NULL AND finishedDate IS NOT NULL GROUP BY 1
