SELECT id AS receipt_id, pointsEarned, item_points FROM (
  SELECT id, pointsEarned,
    (SELECT sum(CAST(e->>'$.pointsEarned' AS DECIMAL(18,4)))
     FROM (SELECT unnest(CAST(CAST(rewardsReceiptItemList AS JSON) AS JSON[])) AS e)) AS item_points
  FROM bronze_receipts
) WHERE pointsEarned <> item_points
