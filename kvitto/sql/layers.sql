-- Bronze and silver layers over the landed feeds, stated with flat SQL.
-- A landed file is rejected when any non-blank line is not a JSON object,
-- has no text _id.$oid, or holds a value that does not convert; per id the
-- surviving row comes from the last accepted file in landing order, and
-- within a file from the greatest modifyDate (NULL lowest).
r_obj AS (
  SELECT src_file, line_no, landed_at, CAST(body AS JSON) AS j
  FROM receipt_docs
  WHERE NOT regexp_matches(body, '^\s*$') AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
r_conv AS (
  SELECT src_file, line_no, landed_at,
    CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN j->>'$._id."$oid"' END AS id,
    NULLIF(j->>'$.bonusPointsEarned', '') AS t_bonus,
    NULLIF(j->>'$.pointsEarned', '') AS t_points,
    NULLIF(j->>'$.purchasedItemCount', '') AS t_count,
    NULLIF(j->>'$.totalSpent', '') AS t_total,
    NULLIF(j->>'$.bonusPointsEarnedReason', '') AS bonusPointsEarnedReason,
    NULLIF(j->>'$.rewardsReceiptStatus', '') AS rewardsReceiptStatus,
    NULLIF(j->>'$.userId', '') AS userId,
    j->'$.createDate' AS d_create, j->'$.dateScanned' AS d_scan, j->'$.finishedDate' AS d_finish,
    j->'$.modifyDate' AS d_modify, j->'$.pointsAwardedDate' AS d_award, j->'$.purchaseDate' AS d_purchase,
    json_type(j, '$.rewardsReceiptItemList') AS l_type,
    j->'$.rewardsReceiptItemList' AS l_raw
  FROM r_obj
),
r_typed AS (
  SELECT *,
    TRY_CAST(t_bonus AS DECIMAL(18,4)) AS bonusPointsEarned,
    TRY_CAST(t_points AS DECIMAL(18,4)) AS pointsEarned,
    TRY_CAST(t_count AS DECIMAL(18,4)) AS purchasedItemCount,
    TRY_CAST(t_total AS DECIMAL(18,4)) AS totalSpent,
    TRY_CAST(d_create->>'$."$date"' AS BIGINT) AS createDate,
    TRY_CAST(d_scan->>'$."$date"' AS BIGINT) AS dateScanned,
    TRY_CAST(d_finish->>'$."$date"' AS BIGINT) AS finishedDate,
    TRY_CAST(d_modify->>'$."$date"' AS BIGINT) AS modifyDate,
    TRY_CAST(d_award->>'$."$date"' AS BIGINT) AS pointsAwardedDate,
    TRY_CAST(d_purchase->>'$."$date"' AS BIGINT) AS purchaseDate,
    CASE WHEN l_type IS NULL OR l_type = 'NULL' OR json_array_length(l_raw) = 0 THEN '[]'
         ELSE CAST(l_raw AS VARCHAR) END AS rewardsReceiptItemList
  FROM r_conv
),
r_ok AS (
  SELECT *,
    id IS NOT NULL
    AND (t_bonus IS NULL OR bonusPointsEarned IS NOT NULL)
    AND (t_points IS NULL OR pointsEarned IS NOT NULL)
    AND (t_count IS NULL OR purchasedItemCount IS NOT NULL)
    AND (t_total IS NULL OR totalSpent IS NOT NULL)
    AND (d_create IS NULL OR json_type(d_create) = 'NULL' OR createDate IS NOT NULL)
    AND (d_scan IS NULL OR json_type(d_scan) = 'NULL' OR dateScanned IS NOT NULL)
    AND (d_finish IS NULL OR json_type(d_finish) = 'NULL' OR finishedDate IS NOT NULL)
    AND (d_modify IS NULL OR json_type(d_modify) = 'NULL' OR modifyDate IS NOT NULL)
    AND (d_award IS NULL OR json_type(d_award) = 'NULL' OR pointsAwardedDate IS NOT NULL)
    AND (d_purchase IS NULL OR json_type(d_purchase) = 'NULL' OR purchaseDate IS NOT NULL)
    AND (l_type IS NULL OR l_type IN ('NULL', 'ARRAY')) AS ok
  FROM r_typed
),
r_bad_files AS (
  SELECT DISTINCT src_file FROM receipt_docs
  WHERE NOT regexp_matches(body, '^\s*$')
    AND (NOT json_valid(body) OR src_file || '#' || line_no NOT IN (SELECT src_file || '#' || line_no FROM r_ok WHERE ok))
),
bronze_receipts AS (
  SELECT id, bonusPointsEarned, bonusPointsEarnedReason, createDate, dateScanned, finishedDate, modifyDate,
         pointsAwardedDate, pointsEarned, purchaseDate, purchasedItemCount, rewardsReceiptStatus,
         rewardsReceiptItemList, totalSpent, userId, src_file AS last_src_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, src_file DESC,
                                 COALESCE(modifyDate, -9223372036854775807) DESC, line_no DESC) AS rn
    FROM r_ok WHERE ok AND src_file NOT IN (SELECT src_file FROM r_bad_files)
  ) WHERE rn = 1
),
u_obj AS (
  SELECT src_file, line_no, landed_at, CAST(body AS JSON) AS j
  FROM user_docs
  WHERE NOT regexp_matches(body, '^\s*$') AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
u_typed AS (
  SELECT src_file, line_no, landed_at,
    CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN j->>'$._id."$oid"' END AS id,
    NULLIF(j->>'$.state', '') AS state,
    j->'$.createdDate' AS d_created, TRY_CAST(j->>'$.createdDate."$date"' AS BIGINT) AS createdDate,
    NULLIF(j->>'$.role', '') AS role,
    NULLIF(j->>'$.active', '') AS t_active,
    CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN (j->>'$.active') = 'true' END AS active,
    NULLIF(j->>'$.signUpSource', '') AS signUpSource,
    j->'$.lastLogin' AS d_login, TRY_CAST(j->>'$.lastLogin."$date"' AS BIGINT) AS lastLoginDate
  FROM u_obj
),
u_ok AS (
  SELECT *, id IS NOT NULL
    AND (t_active IS NULL OR active IS NOT NULL)
    AND (d_created IS NULL OR json_type(d_created) = 'NULL' OR createdDate IS NOT NULL)
    AND (d_login IS NULL OR json_type(d_login) = 'NULL' OR lastLoginDate IS NOT NULL) AS ok
  FROM u_typed
),
u_bad_files AS (
  SELECT DISTINCT src_file FROM user_docs
  WHERE NOT regexp_matches(body, '^\s*$')
    AND (NOT json_valid(body) OR src_file || '#' || line_no NOT IN (SELECT src_file || '#' || line_no FROM u_ok WHERE ok))
),
bronze_users AS (
  SELECT id, state, createdDate, role, active, signUpSource, lastLoginDate FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
    FROM u_ok WHERE ok AND src_file NOT IN (SELECT src_file FROM u_bad_files)
  ) WHERE rn = 1
),
b_obj AS (
  SELECT src_file, line_no, landed_at, CAST(body AS JSON) AS j
  FROM brand_docs
  WHERE NOT regexp_matches(body, '^\s*$') AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
b_typed AS (
  SELECT src_file, line_no, landed_at,
    CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN j->>'$._id."$oid"' END AS id,
    NULLIF(j->>'$.barcode', '') AS barcode, NULLIF(j->>'$.brandCode', '') AS brandCode,
    NULLIF(j->>'$.category', '') AS category, NULLIF(j->>'$.categoryCode', '') AS categoryCode,
    NULLIF(j->>'$.name', '') AS name,
    NULLIF(j->>'$.topBrand', '') AS t_top,
    CASE WHEN json_type(j, '$.topBrand') = 'BOOLEAN' THEN (j->>'$.topBrand') = 'true' END AS topBrand,
    json_type(j, '$.cpg') AS cpg_type,
    CASE WHEN json_type(j, '$.cpg."$id"."$oid"') = 'VARCHAR' THEN j->>'$.cpg."$id"."$oid"' END AS cpgId,
    NULLIF(j->>'$.cpg."$ref"', '') AS cpgRef
  FROM b_obj
),
b_ok AS (
  SELECT *, id IS NOT NULL AND (t_top IS NULL OR topBrand IS NOT NULL)
    AND (cpg_type IS NULL OR cpg_type IN ('NULL', 'OBJECT')) AS ok
  FROM b_typed
),
b_bad_files AS (
  SELECT DISTINCT src_file FROM brand_docs
  WHERE NOT regexp_matches(body, '^\s*$')
    AND (NOT json_valid(body) OR src_file || '#' || line_no NOT IN (SELECT src_file || '#' || line_no FROM b_ok WHERE ok))
),
bronze_brands AS (
  SELECT id, barcode, brandCode, category, categoryCode, name, topBrand, cpgId, cpgRef FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
    FROM b_ok WHERE ok AND src_file NOT IN (SELECT src_file FROM b_bad_files)
  ) WHERE rn = 1
),
item_pos AS (
  SELECT r.*, u.active AS user_active, u.createdDate AS user_created_ms,
         unnest(range(CAST(json_array_length(CAST(r.rewardsReceiptItemList AS JSON)) AS BIGINT))) AS item_position
  FROM bronze_receipts r LEFT JOIN bronze_users u ON r.userId = u.id
  WHERE json_array_length(CAST(r.rewardsReceiptItemList AS JSON)) > 0
),
receipt_items AS (
  SELECT id AS receipt_id, CAST(item_position AS INTEGER) AS item_position, rewardsReceiptStatus,
    DATE '1970-01-01' + CAST(floor(purchaseDate / 86400000) AS INTEGER) AS purchase_date,
    DATE '1970-01-01' + CAST(floor(finishedDate / 86400000) AS INTEGER) AS finish_date,
    DATE '1970-01-01' + CAST(floor(createDate / 86400000) AS INTEGER) AS create_date,
    userId AS user_id, user_active,
    DATE '1970-01-01' + CAST(floor(user_created_ms / 86400000) AS INTEGER) AS user_create_date,
    it->>'$.barcode' AS barcode,
    CAST(it->>'$.finalPrice' AS DECIMAL(18,4)) AS final_price,
    CAST(it->>'$.itemPrice' AS DECIMAL(18,4)) AS item_price,
    CAST(it->>'$.quantityPurchased' AS INTEGER) AS qty_purchased,
    it->>'$.brandCode' AS brand_code,
    it->>'$.rewardsGroup' AS rewards_group,
    it->>'$.rewardsProductPartnerId' AS brand_cpg_id,
    CAST(it->>'$.discountedItemPrice' AS DECIMAL(18,4)) AS discounted_item_price,
    CAST(it->>'$.deleted' AS BOOLEAN) AS item_deleted,
    CAST(it->>'$.priceAfterCoupon' AS DECIMAL(18,4)) AS price_after_coupon
  FROM (SELECT *, json_extract(CAST(rewardsReceiptItemList AS JSON), '$[' || item_position || ']') AS it FROM item_pos)
)
