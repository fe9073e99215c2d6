-- Reversed payments per month and seller code.  DuckDB dialect.
WITH sold AS (
    SELECT CAST(date_trunc('month', p.paid_at) AS DATE) AS month, trim(s.code, ' ') AS code, p.amount,
           date_trunc('month', p.loaded_at) > date_trunc('month', p.paid_at) AS late
    FROM payments p JOIN staff s ON s.phone = p.seller_phone
    WHERE p.paid_at IS NOT NULL
)
SELECT month, code, count(*) FILTER (amount < 0) AS reversals,
       CAST(sum(amount) FILTER (amount < 0) AS DECIMAL(38,2)) AS reversal_amount,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DECIMAL(38,2)) AS gross_amount,
       -CAST(sum(amount) FILTER (amount < 0) AS DOUBLE) / CAST(sum(amount) FILTER (amount > 0) AS DOUBLE) AS reversal_share,
       count(*) FILTER (amount < 0 AND late) AS late_reversals,
       CAST(coalesce(sum(amount) FILTER (amount < 0 AND late), 0) AS DECIMAL(38,2)) AS late_reversal_amount
FROM sold
GROUP BY month, code
HAVING reversals > 0
