SELECT rewardsReceiptStatus,
       CAST(round(avg(spend), 2) AS DECIMAL(38,2)) AS avg_total_spend,
       CAST(round(sum(spend), 2) AS DECIMAL(38,2)) AS total_spend,
       CAST(sum(lines) AS BIGINT) AS total_items_purchased,
       CAST(sum(units) AS BIGINT) AS total_quantity_purchased
FROM (SELECT rewardsReceiptStatus, receipt_id, sum(final_price) AS spend, count(*) AS lines,
             sum(qty_purchased) AS units
      FROM receipt_items WHERE rewardsReceiptStatus IN ('FINISHED', 'REJECTED')
      GROUP BY rewardsReceiptStatus, receipt_id)
GROUP BY rewardsReceiptStatus
