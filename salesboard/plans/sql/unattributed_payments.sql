-- Per paid month, payments whose seller phone matches no roster phone.
WITH rows AS (
    SELECT CAST(date_trunc('month', CAST(paid_at AS DATE)) AS DATE) AS month, amount,
           seller_phone IS NULL OR seller_phone NOT IN (SELECT phone FROM staff WHERE phone IS NOT NULL) AS lost
    FROM payments
)
SELECT month, count(*) FILTER (WHERE lost) AS unattributed_rows,
       CAST(sum(amount) FILTER (WHERE lost) AS DECIMAL(30,2)) AS unattributed_amount,
       count(*) AS total_rows
FROM rows
GROUP BY month
HAVING count(*) FILTER (WHERE lost) > 0
