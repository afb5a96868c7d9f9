SELECT i.receipt_id, i.item_position, i.brand_cpg_id, i.brand_code, b.id AS brand_id, b.name AS brand_name
FROM receipt_items i JOIN bronze_brands b ON b.brandCode = i.brand_code
WHERE (SELECT count(*) FROM bronze_brands s WHERE s.cpgId = i.brand_cpg_id) > 1
  AND (SELECT count(*) FROM bronze_brands s WHERE s.brandCode = i.brand_code) = 1
