SELECT count(*) AS total_items, count(brand_code) AS with_brand_code,
       count(*) - count(brand_code) AS without_brand_code
FROM receipt_items
