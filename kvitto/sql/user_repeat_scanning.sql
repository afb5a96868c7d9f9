SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(createdDate / 86400000) AS INTEGER)) AS DATE) AS signup_month,
  count(*) AS users,
  avg(CASE WHEN gap <= 30 * 86400000::BIGINT THEN 1.0 ELSE 0 END) AS share_30d,
  avg(CASE WHEN gap <= 60 * 86400000::BIGINT THEN 1.0 ELSE 0 END) AS share_60d,
  avg(CASE WHEN gap <= 90 * 86400000::BIGINT THEN 1.0 ELSE 0 END) AS share_90d
FROM (
  SELECT userId, lead(dateScanned) OVER w - dateScanned AS gap, row_number() OVER w AS nth
  FROM bronze_receipts WHERE dateScanned IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY dateScanned, id)
) s JOIN bronze_users u ON u.id = s.userId
WHERE nth = 1 GROUP BY 1
