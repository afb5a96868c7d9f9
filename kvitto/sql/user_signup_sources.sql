SELECT signUpSource, state, role, count(*) AS users, count(*) FILTER (WHERE active) AS active_users,
       count(*) FILTER (WHERE id IN (SELECT userId FROM bronze_receipts WHERE userId IS NOT NULL)) AS scanning_users
FROM bronze_users GROUP BY 1, 2, 3
