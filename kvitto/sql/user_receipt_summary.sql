SELECT r.user_id, r.receipts, r.finished_receipts, coalesce(i.item_lines, 0) AS item_lines, i.item_spend,
       r.first_purchase, r.last_purchase, r.user_id IN (SELECT id FROM bronze_users) AS known_user
FROM (SELECT userId AS user_id, count(*) AS receipts,
             count(*) FILTER (WHERE rewardsReceiptStatus = 'FINISHED') AS finished_receipts,
             min(DATE '1970-01-01' + CAST(floor(purchaseDate / 86400000) AS INTEGER)) AS first_purchase,
             max(DATE '1970-01-01' + CAST(floor(purchaseDate / 86400000) AS INTEGER)) AS last_purchase
      FROM bronze_receipts WHERE userId IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT user_id, count(*) AS item_lines, CAST(sum(final_price) AS DECIMAL(28,4)) AS item_spend
           FROM receipt_items GROUP BY 1) i ON r.user_id = i.user_id
