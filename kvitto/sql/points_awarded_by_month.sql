SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(pointsAwardedDate / 86400000) AS INTEGER)) AS DATE) AS month,
       count(*) AS receipts, CAST(sum(pointsEarned) AS DECIMAL(28,4)) AS points_earned,
       CAST(sum(bonusPointsEarned) AS DECIMAL(28,4)) AS bonus_points, count(bonusPointsEarned) AS with_bonus
FROM bronze_receipts WHERE pointsAwardedDate IS NOT NULL GROUP BY 1
