SELECT * FROM (
  SELECT id AS receipt_id, CAST(item_position AS INTEGER) AS item_position, rewardsReceiptStatus,
    CAST(it->>'$.needsReview' AS BOOLEAN) AS needs_review,
    CAST(it->>'$.userFlaggedNewItem' AS BOOLEAN) AS flagged_new_item,
    it->>'$.barcode' AS barcode, it->>'$.userFlaggedBarcode' AS flagged_barcode,
    CAST(it->>'$.finalPrice' AS DECIMAL(18,4)) AS final_price,
    CAST(it->>'$.userFlaggedPrice' AS DECIMAL(18,4)) AS flagged_price,
    CAST(it->>'$.quantityPurchased' AS INTEGER) AS qty_purchased,
    CAST(it->>'$.userFlaggedQuantity' AS INTEGER) AS flagged_quantity
  FROM (SELECT *, json_extract(CAST(rewardsReceiptItemList AS JSON), '$[' || item_position || ']') AS it FROM item_pos)
) WHERE needs_review OR flagged_new_item OR flagged_barcode IS NOT NULL
  OR flagged_price IS NOT NULL OR flagged_quantity IS NOT NULL
