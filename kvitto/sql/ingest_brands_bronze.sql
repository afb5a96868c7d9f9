SELECT * FROM bronze_brands
