SELECT u.brand_code, c.brandCode AS catalog_code, u.item_lines, u.receipts
FROM (SELECT brand_code, count(*) AS item_lines, count(DISTINCT receipt_id) AS receipts
      FROM receipt_items WHERE brand_code IS NOT NULL
        AND brand_code NOT IN (SELECT brandCode FROM bronze_brands WHERE brandCode IS NOT NULL)
      GROUP BY 1) u
JOIN (SELECT DISTINCT brandCode FROM bronze_brands WHERE brandCode IS NOT NULL) c
  ON upper(trim(u.brand_code)) = upper(trim(c.brandCode))
