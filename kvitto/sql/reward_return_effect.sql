SELECT bonusPointsEarnedReason, count(*) AS receipts, count(next_scan) AS returned,
  avg((next_scan - dateScanned) / 86400000.0) AS avg_days_to_next,
  CAST(avg(CASE WHEN next_scan IS NOT NULL THEN next_spend END) AS DOUBLE) AS avg_next_spend
FROM (
  SELECT bonusPointsEarnedReason, dateScanned,
    lead(dateScanned) OVER w AS next_scan, lead(totalSpent) OVER w AS next_spend
  FROM bronze_receipts
  WHERE userId IS NOT NULL AND DATE '1970-01-01' + CAST(floor(dateScanned / 86400000) AS INTEGER) >= DATE '2020-08-20'
  WINDOW w AS (PARTITION BY userId ORDER BY dateScanned, id)
) GROUP BY 1
