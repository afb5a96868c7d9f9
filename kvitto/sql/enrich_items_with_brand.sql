SELECT i.receipt_id, i.item_position, i.brand_cpg_id, b.name AS brand_name, b.category AS category_name
FROM receipt_items i
LEFT JOIN (SELECT * FROM bronze_brands WHERE cpgId IN (
             SELECT cpgId FROM bronze_brands WHERE cpgId IS NOT NULL GROUP BY 1 HAVING count(*) = 1)) b
  ON i.brand_cpg_id = b.cpgId
