-- Per paid month: rows, rows loaded in a later month, their amount and the
-- longest delay in days.
WITH rows AS (
    SELECT CAST(date_trunc('month', CAST(paid_at AS DATE)) AS DATE) AS month, amount,
           date_trunc('month', CAST(loaded_at AS DATE)) > date_trunc('month', CAST(paid_at AS DATE)) AS late,
           date_diff('day', CAST(paid_at AS DATE), CAST(loaded_at AS DATE)) AS delay
    FROM payments
    WHERE paid_at IS NOT NULL
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CAST(sum(amount) FILTER (WHERE late) AS DECIMAL(30,2)) AS late_amount,
       CAST(max(delay) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM rows
GROUP BY month
