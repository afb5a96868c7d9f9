SELECT r.id AS receipt_id, r.totalSpent, i.item_spend, r.purchasedItemCount, i.item_lines, i.item_units,
       CASE WHEN r.totalSpent IS NOT NULL AND i.item_spend IS NOT NULL THEN r.totalSpent <> i.item_spend END AS spend_mismatch,
       CASE WHEN r.purchasedItemCount IS NOT NULL THEN r.purchasedItemCount <> i.item_lines END AS count_mismatch
FROM bronze_receipts r
JOIN (SELECT receipt_id, CAST(sum(final_price) AS DECIMAL(28,4)) AS item_spend, count(*) AS item_lines,
             CAST(sum(qty_purchased) AS BIGINT) AS item_units FROM receipt_items GROUP BY 1) i
  ON r.id = i.receipt_id
