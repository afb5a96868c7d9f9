SELECT id, rewardsReceiptStatus, modifyDate, userId, totalSpent, src_file AS last_src_file FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, src_file DESC,
                               COALESCE(modifyDate, -9223372036854775807) DESC, line_no DESC) AS rn
  FROM r_ok WHERE ok AND landed_at <= TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND src_file NOT IN (SELECT src_file FROM r_bad_files)
) WHERE rn = 1
