SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(purchaseDate / 86400000) AS INTEGER)) AS DATE) AS month,
       rewardsReceiptStatus, count(*) AS receipts, CAST(sum(totalSpent) AS DECIMAL(28,4)) AS total_spent,
       CAST(sum(json_array_length(CAST(rewardsReceiptItemList AS JSON))) AS BIGINT) AS list_items
FROM bronze_receipts GROUP BY 1, 2
